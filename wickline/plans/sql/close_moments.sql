SELECT *,
    if(count(close) OVER w12 = 12, avg(close) OVER w12, NULL) AS mean_12,
    CASE WHEN count(close) OVER w12 < 12 THEN NULL
        WHEN min(close) OVER w12 = max(close) OVER w12 THEN 0
        ELSE stddev_samp(close) OVER w12 END AS std_12,
    if(count(close) OVER w24 = 24, avg(close) OVER w24, NULL) AS mean_24,
    CASE WHEN count(close) OVER w24 < 24 THEN NULL
        WHEN min(close) OVER w24 = max(close) OVER w24 THEN 0
        ELSE stddev_samp(close) OVER w24 END AS std_24,
    if(count(close) OVER w48 = 48, avg(close) OVER w48, NULL) AS mean_48,
    CASE WHEN count(close) OVER w48 < 48 THEN NULL
        WHEN min(close) OVER w48 = max(close) OVER w48 THEN 0
        ELSE stddev_samp(close) OVER w48 END AS std_48,
    if(count(close) OVER w96 = 96, avg(close) OVER w96, NULL) AS mean_96,
    CASE WHEN count(close) OVER w96 < 96 THEN NULL
        WHEN min(close) OVER w96 = max(close) OVER w96 THEN 0
        ELSE stddev_samp(close) OVER w96 END AS std_96
FROM {{candle_bars}}
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w12 AS (w ROWS 11 PRECEDING),
    w24 AS (w ROWS 23 PRECEDING),
    w48 AS (w ROWS 47 PRECEDING),
    w96 AS (w ROWS 95 PRECEDING)
