SELECT row_id, provider, symbol, bar_interval, start_time,
    100 * (close / nullif(lag(close, 12) OVER w, 0) - 1) AS close_roc_12h,
    100 * (close / nullif(lag(close, 24) OVER w, 0) - 1) AS close_roc_24h,
    100 * (close / nullif(lag(close, 48) OVER w, 0) - 1) AS close_roc_48h,
    100 * (close / nullif(lag(close, 96) OVER w, 0) - 1) AS close_roc_96h
FROM {{candle_bars}}
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
