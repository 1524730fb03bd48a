SELECT run_id, count(*) AS bars, max(start_time) AS last_time,
    last(position ORDER BY start_time, row_id) AS position,
    last(equity ORDER BY start_time, row_id) AS equity,
    last(drawdown ORDER BY start_time, row_id) AS drawdown,
    min(drawdown) AS max_drawdown,
    min(start_time) FILTER (drawdown < -0.40) AS breach_time
FROM {{backtest_ledger}}
GROUP BY run_id
