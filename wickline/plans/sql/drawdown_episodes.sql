WITH marked AS (
    SELECT *, lead(start_time) OVER w AS next_time,
        last_value(if(drawdown >= -1e-12, row_id, NULL) IGNORE NULLS) OVER w AS peak_bar
    FROM {{backtest_ledger}}
    WINDOW w AS (PARTITION BY run_id ORDER BY start_time, row_id)
)
SELECT run_id, min(start_time) AS peak_time,
    last(next_time ORDER BY start_time, row_id) AS recovery_time,
    count(*) FILTER (drawdown < -1e-12) AS bars_below,
    min(drawdown) AS depth
FROM marked
GROUP BY run_id, peak_bar
HAVING depth <= -0.01
