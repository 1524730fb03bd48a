-- Reads `positions`, which the enclosing statement defines. One row per `account`.
SELECT account, count(*) AS bars,
    if(min(strategy_return) = max(strategy_return), 0,
        avg(strategy_return) / nullif(stddev_pop(strategy_return), 0) * sqrt(252 * 24)) AS sharpe,
    min(drawdown) AS max_drawdown,
    coalesce(sum(turnover), 0) / count(*) AS trade_frequency,
    coalesce(count(*) FILTER (strategy_return > 0)
        / nullif(count(*) FILTER (strategy_return < 0), 0), 'infinity'::DOUBLE) AS win_loss_ratio,
    count(*) FILTER (position <> 0) AS total_trades,
    coalesce(count(*) FILTER (strategy_return > 0) / nullif(total_trades, 0), 0) AS win_rate,
    coalesce(avg(strategy_return) FILTER (strategy_return > 0), 0) AS avg_win,
    if(win_rate = 1, 0, avg(strategy_return) FILTER (strategy_return < 0)) AS avg_loss,
    if(avg_loss = 0, 'infinity'::DOUBLE, abs(avg_win / nullif(avg_loss, 0))) AS profit_factor,
    coalesce(sharpe >= 1.8 AND max_drawdown >= -0.40 AND trade_frequency >= 0.03
        AND win_loss_ratio > 1, false) AS meets_criteria
FROM {{ledger_of_positions}}
GROUP BY account
