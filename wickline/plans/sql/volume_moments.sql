SELECT *,
    if(count(volume) OVER w24 = 24, avg(volume) OVER w24, NULL) AS mean_24,
    CASE WHEN count(volume) OVER w24 < 24 THEN NULL
        WHEN min(volume) OVER w24 = max(volume) OVER w24 THEN 0
        ELSE stddev_samp(volume) OVER w24 END AS std_24,
    if(count(volume) OVER w48 = 48, avg(volume) OVER w48, NULL) AS mean_48,
    CASE WHEN count(volume) OVER w48 < 48 THEN NULL
        WHEN min(volume) OVER w48 = max(volume) OVER w48 THEN 0
        ELSE stddev_samp(volume) OVER w48 END AS std_48,
    if(count(volume) OVER w96 = 96, avg(volume) OVER w96, NULL) AS mean_96,
    CASE WHEN count(volume) OVER w96 < 96 THEN NULL
        WHEN min(volume) OVER w96 = max(volume) OVER w96 THEN 0
        ELSE stddev_samp(volume) OVER w96 END AS std_96,
    if(count(volume) OVER w168 = 168, avg(volume) OVER w168, NULL) AS mean_168,
    CASE WHEN count(volume) OVER w168 < 168 THEN NULL
        WHEN min(volume) OVER w168 = max(volume) OVER w168 THEN 0
        ELSE stddev_samp(volume) OVER w168 END AS std_168
FROM {{candle_bars}}
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w24 AS (w ROWS 23 PRECEDING),
    w48 AS (w ROWS 47 PRECEDING),
    w96 AS (w ROWS 95 PRECEDING),
    w168 AS (w ROWS 167 PRECEDING)
