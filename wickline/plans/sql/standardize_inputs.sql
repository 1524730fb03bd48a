WITH inputs AS {{model_inputs}},
scalers AS (
    SELECT provider, symbol, bar_interval,
        avg(close_pct_change) AS change_mean,
        if(min(close_pct_change) = max(close_pct_change), 1,
            stddev_pop(close_pct_change)) AS change_scale,
        avg(close_volatility_24h) AS volatility_mean,
        if(min(close_volatility_24h) = max(close_volatility_24h), 1,
            stddev_pop(close_volatility_24h)) AS volatility_scale,
        avg(volume_momentum_24h) AS momentum_mean,
        if(min(volume_momentum_24h) = max(volume_momentum_24h), 1,
            stddev_pop(volume_momentum_24h)) AS momentum_scale
    FROM inputs
    WHERE usable
    GROUP BY ALL
)
SELECT inputs.*,
    (coalesce(close_pct_change, 0) - change_mean) / change_scale AS z_change,
    (coalesce(close_volatility_24h, 0) - volatility_mean) / volatility_scale AS z_volatility,
    (coalesce(volume_momentum_24h, 0) - momentum_mean) / momentum_scale AS z_momentum
FROM inputs
LEFT JOIN scalers USING (provider, symbol, bar_interval)
