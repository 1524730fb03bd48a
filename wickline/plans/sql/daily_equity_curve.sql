SELECT run_id, epoch_ms(start_time)::DATE AS trade_date, count(*) AS n_bars,
    last(equity ORDER BY start_time, row_id) AS equity,
    last(drawdown ORDER BY start_time, row_id) AS drawdown,
    min(drawdown) AS worst_drawdown
FROM {{backtest_ledger}}
GROUP BY ALL
