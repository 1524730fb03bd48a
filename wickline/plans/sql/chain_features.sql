SELECT row_id, symbol, start_time,
    100 * (median_usd / nullif(lag(median_usd) OVER w, 0) - 1) AS median_usd_pct_change,
    if(count(median_usd) OVER w20 = 20, avg(median_usd) OVER w20, NULL) AS median_usd_ma_20
FROM {{complete_chain}}
WINDOW
    w AS (PARTITION BY symbol ORDER BY start_time, row_id),
    w20 AS (w ROWS 19 PRECEDING)
