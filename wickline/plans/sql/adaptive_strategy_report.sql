WITH positions AS (
    SELECT bar.*, bar.run_id AS account,
        CASE
            WHEN regime_pred = 1 AND signal = 1 THEN 1
            WHEN regime_pred = 2 AND signal = -1 THEN -1
            ELSE 0
        END AS position
    FROM {{run_bars}} AS bar
    JOIN {{adaptive_signals}} USING (row_id)
)
SELECT account AS run_id, * EXCLUDE (account) FROM {{metrics_of_positions}}
