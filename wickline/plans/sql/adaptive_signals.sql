WITH summary AS {{regime_stats}},
thresholds (market, long_above, short_below) AS (
    VALUES ('bull', 0.5, -0.7), ('bear', 1.0, -0.4), ('choppy', 0.8, -0.8), ('untyped', 0.7, -0.7)
)
SELECT row_id, bar.run_id, start_time, edge, regime_type,
    CASE WHEN edge > long_above THEN 1 WHEN edge < short_below THEN -1 ELSE 0 END AS signal,
    least(abs(coalesce(edge, 0)), 5) / 5 AS signal_strength
FROM (SELECT *, run_id IN (SELECT run_id FROM summary) AS typed FROM {{run_bars}}) AS bar
LEFT JOIN summary ON summary.run_id = bar.run_id AND summary.regime = regime_pred
LEFT JOIN thresholds ON market = if(typed, regime_type, 'untyped')
