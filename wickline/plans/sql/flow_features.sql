WITH framed AS (
    SELECT *,
        if(count(inflow_volume) OVER w24 = 24, avg(inflow_volume) OVER w24, NULL) AS mean_24,
        CASE WHEN count(inflow_volume) OVER w24 < 24 THEN NULL
            WHEN min(inflow_volume) OVER w24 = max(inflow_volume) OVER w24 THEN 0
            ELSE stddev_samp(inflow_volume) OVER w24 END AS std_24,
        if(count(inflow_volume) OVER w48 = 48, avg(inflow_volume) OVER w48, NULL) AS mean_48,
        CASE WHEN count(inflow_volume) OVER w48 < 48 THEN NULL
            WHEN min(inflow_volume) OVER w48 = max(inflow_volume) OVER w48 THEN 0
            ELSE stddev_samp(inflow_volume) OVER w48 END AS std_48,
        if(count(inflow_volume) OVER w96 = 96, avg(inflow_volume) OVER w96, NULL) AS mean_96,
        CASE WHEN count(inflow_volume) OVER w96 < 96 THEN NULL
            WHEN min(inflow_volume) OVER w96 = max(inflow_volume) OVER w96 THEN 0
            ELSE stddev_samp(inflow_volume) OVER w96 END AS std_96
    FROM {{complete_flows}}
    WINDOW
        w AS (PARTITION BY symbol ORDER BY start_time, row_id),
        w24 AS (w ROWS 23 PRECEDING),
        w48 AS (w ROWS 47 PRECEDING),
        w96 AS (w ROWS 95 PRECEDING)
)
SELECT row_id, symbol, start_time,
    100 * (inflow_volume / nullif(lag(inflow_volume) OVER w, 0) - 1) AS inflow_volume_pct_change,
    if(count(inflow_volume) OVER w20 = 20, avg(inflow_volume) OVER w20, NULL)
        AS inflow_volume_ma_20,
    100 * (inflow_mean / nullif(lag(inflow_mean) OVER w, 0) - 1) AS inflow_mean_pct_change,
    if(count(inflow_mean) OVER w20 = 20, avg(inflow_mean) OVER w20, NULL)
        AS inflow_mean_ma_20,
    inflow_volume / nullif(mean_24, 0) AS inflow_volume_momentum_24h,
    inflow_volume / nullif(mean_48, 0) AS inflow_volume_momentum_48h,
    inflow_volume / nullif(mean_96, 0) AS inflow_volume_momentum_96h,
    (inflow_volume - mean_24) / nullif(std_24, 0) AS inflow_volume_zscore_24h,
    (inflow_volume - mean_48) / nullif(std_48, 0) AS inflow_volume_zscore_48h,
    (inflow_volume - mean_96) / nullif(std_96, 0) AS inflow_volume_zscore_96h
FROM framed
WINDOW
    w AS (PARTITION BY symbol ORDER BY start_time, row_id),
    w20 AS (w ROWS 19 PRECEDING)
