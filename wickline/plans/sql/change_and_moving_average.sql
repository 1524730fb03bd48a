SELECT row_id, provider, symbol, bar_interval, start_time,
    100 * (open / nullif(lag(open) OVER w, 0) - 1) AS open_pct_change,
    if(count(open) OVER w20 = 20, avg(open) OVER w20, NULL) AS open_ma_20,
    100 * (high / nullif(lag(high) OVER w, 0) - 1) AS high_pct_change,
    if(count(high) OVER w20 = 20, avg(high) OVER w20, NULL) AS high_ma_20,
    100 * (low / nullif(lag(low) OVER w, 0) - 1) AS low_pct_change,
    if(count(low) OVER w20 = 20, avg(low) OVER w20, NULL) AS low_ma_20,
    100 * (close / nullif(lag(close) OVER w, 0) - 1) AS close_pct_change,
    if(count(close) OVER w20 = 20, avg(close) OVER w20, NULL) AS close_ma_20,
    100 * (volume / nullif(lag(volume) OVER w, 0) - 1) AS volume_pct_change,
    if(count(volume) OVER w20 = 20, avg(volume) OVER w20, NULL) AS volume_ma_20
FROM {{candle_bars}}
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w20 AS (w ROWS 19 PRECEDING)
