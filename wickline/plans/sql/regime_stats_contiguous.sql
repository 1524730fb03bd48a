WITH regime_returns AS (
    SELECT run_id, regime,
        if(lag(regime) OVER w = regime, close / nullif(lag(close) OVER w, 0) - 1, NULL) AS change
    FROM {{run_bars}}
    WINDOW w AS (PARTITION BY run_id ORDER BY start_time, row_id)
)
SELECT * FROM {{summary_of_returns}}
