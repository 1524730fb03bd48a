WITH positions AS (
    SELECT *, struct_pack(run_id, threshold_bp) AS account,
        CASE
            WHEN regime_pred = 1 AND edge > threshold_bp / 100 THEN 1
            WHEN regime_pred = 2 AND edge < -threshold_bp / 100 THEN -1
            ELSE 0
        END AS position
    FROM (SELECT *, unnest([0, 40, 50, 70, 80, 100, 150, 200]) AS threshold_bp FROM {{run_bars}})
)
SELECT unnest(account), * EXCLUDE (account) FROM {{metrics_of_positions}}
