-- Reads `regime_returns` (run_id, regime, change), which the enclosing statement defines.
SELECT run_id, regime, count(*) AS n_bars,
    24 * avg(change) AS mean_return,
    sqrt(24) * stddev_samp(change) * (min(change) < max(change))::INT AS volatility,
    if(volatility > 0, mean_return / volatility, 0) AS sharpe,
    CASE
        WHEN mean_return > 0 AND sharpe > 1 THEN 'bull'
        WHEN mean_return < 0 AND abs(mean_return) > volatility THEN 'bear'
        ELSE 'choppy'
    END AS regime_type
FROM regime_returns
WHERE regime IS NOT NULL
GROUP BY run_id, regime
