SELECT *, run_id AS account,
    CASE
        WHEN regime_pred = 1 AND edge > 0.7 THEN 1
        WHEN regime_pred = 2 AND edge < -0.7 THEN -1
        ELSE 0
    END AS position
FROM {{run_bars}}
