WITH framed AS (
    SELECT *,
        greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
    FROM {{candle_bars}}
    WINDOW
        w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
)
SELECT row_id, provider, symbol, bar_interval, start_time,
    tr,
    if(count(tr) OVER w24 = 24, avg(tr) OVER w24, NULL) AS atr_24h
FROM framed
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w24 AS (w ROWS 23 PRECEDING)
