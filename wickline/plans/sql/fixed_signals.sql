SELECT row_id, run_id, start_time, edge,
    CASE WHEN edge > 0.7 THEN 1 WHEN edge < -0.7 THEN -1 ELSE 0 END AS signal,
    least(abs(coalesce(edge, 0)), 5) / 5 AS signal_strength
FROM {{run_bars}}
