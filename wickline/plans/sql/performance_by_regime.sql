WITH positions AS {{fixed_positions}}
SELECT run_id, regime_pred, count(*) AS n_bars,
    count(*) FILTER (position <> 0) AS n_trades,
    count(*) FILTER (strategy_return > 0) AS n_wins,
    count(*) FILTER (strategy_return < 0) AS n_losses,
    coalesce(sum(strategy_return), 0) AS return_sum,
    count(*) FILTER (signal <> position) AS n_blocked,
    coalesce(sum(signal * price_return) FILTER (signal <> position), 0) AS blocked_return_sum
FROM {{ledger_of_positions}}
JOIN (SELECT row_id, signal FROM {{fixed_signals}}) USING (row_id)
WHERE regime_pred IS NOT NULL
GROUP BY ALL
