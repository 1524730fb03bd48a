SELECT row_id, provider, symbol, bar_interval, start_time,
    if(count(*) OVER w48 = 48, close / nullif(max(high) OVER w48, 0), NULL) AS close_to_high_ratio,
    if(count(*) OVER w48 = 48, close / nullif(min(low) OVER w48, 0), NULL) AS close_to_low_ratio
FROM {{candle_bars}}
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w48 AS (w ROWS 47 PRECEDING)
