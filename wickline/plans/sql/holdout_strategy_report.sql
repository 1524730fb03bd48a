-- Blanking the holdout's regimes makes the adaptive signals take their types from the first part.
WITH segmented AS (
    SELECT * EXCLUDE (cost, edge),
        if(row_number() OVER (run ORDER BY start_time, row_id) <= 4 * count(*) OVER run // 5,
            'train', 'holdout') AS segment
    FROM {{run_bars}}
    WINDOW run AS (PARTITION BY run_id)
),
signals AS (
    WITH forecast_runs AS (
        SELECT * REPLACE (if(segment = 'train', regime, NULL) AS regime) FROM segmented
    )
    SELECT row_id, signal FROM {{adaptive_signals}}
),
positions AS (
    SELECT *, struct_pack(run_id, segment) AS account, 0 AS cost,
        CASE
            WHEN regime_pred = 1 AND signal = 1 THEN 1
            WHEN regime_pred = 2 AND signal = -1 THEN -1
            ELSE 0
        END AS position
    FROM segmented
    JOIN signals USING (row_id)
)
SELECT unnest(account), * EXCLUDE (account) FROM {{metrics_of_positions}}
