WITH regime_returns AS (
    SELECT run_id, regime, close / nullif(lag(close) OVER w, 0) - 1 AS change
    FROM {{run_bars}}
    WINDOW w AS (PARTITION BY run_id, regime ORDER BY start_time, row_id)
)
SELECT * FROM {{summary_of_returns}}
