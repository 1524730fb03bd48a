SELECT row_id, provider, symbol, bar_interval, start_time,
    100 * std_24 / nullif(mean_24, 0) AS close_volatility_24h,
    100 * std_48 / nullif(mean_48, 0) AS close_volatility_48h,
    100 * std_96 / nullif(mean_96, 0) AS close_volatility_96h
FROM {{close_moments}}
