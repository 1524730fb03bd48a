WITH moves AS (
    SELECT *, coalesce(close - lag(close) OVER w, 0) AS step
    FROM {{candle_bars}}
    WINDOW w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
)
SELECT row_id, provider, symbol, bar_interval, start_time,
    if(count(*) OVER w12 = 12, 100, NULL) * sum(greatest(step, 0)) OVER w12
        / nullif(sum(abs(step)) OVER w12, 0) AS close_rsi_12h,
    if(count(*) OVER w24 = 24, 100, NULL) * sum(greatest(step, 0)) OVER w24
        / nullif(sum(abs(step)) OVER w24, 0) AS close_rsi_24h,
    if(count(*) OVER w48 = 48, 100, NULL) * sum(greatest(step, 0)) OVER w48
        / nullif(sum(abs(step)) OVER w48, 0) AS close_rsi_48h,
    if(count(*) OVER w96 = 96, 100, NULL) * sum(greatest(step, 0)) OVER w96
        / nullif(sum(abs(step)) OVER w96, 0) AS close_rsi_96h
FROM moves
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w12 AS (w ROWS 11 PRECEDING),
    w24 AS (w ROWS 23 PRECEDING),
    w48 AS (w ROWS 47 PRECEDING),
    w96 AS (w ROWS 95 PRECEDING)
