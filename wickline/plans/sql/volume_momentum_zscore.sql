SELECT row_id, provider, symbol, bar_interval, start_time,
    volume / nullif(mean_24, 0) AS volume_momentum_24h,
    volume / nullif(mean_48, 0) AS volume_momentum_48h,
    volume / nullif(mean_96, 0) AS volume_momentum_96h,
    (volume - mean_24) / nullif(std_24, 0) AS volume_zscore_24h,
    (volume - mean_48) / nullif(std_48, 0) AS volume_zscore_48h,
    (volume - mean_96) / nullif(std_96, 0) AS volume_zscore_96h
FROM {{volume_moments}}
