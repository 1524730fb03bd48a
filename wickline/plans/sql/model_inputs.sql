SELECT row_id, provider, symbol, bar_interval, start_time,
    close_pct_change, close_volatility_24h, volume_momentum_24h,
    close_pct_change + close_volatility_24h + volume_momentum_24h IS NOT NULL AS usable
FROM {{change_and_moving_average}}
NATURAL JOIN {{rolling_volatility}}
NATURAL JOIN {{volume_momentum_zscore}}
