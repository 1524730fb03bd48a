SELECT
    row_number() OVER (ORDER BY start_time, provider, symbol, bar_interval, row_id)::INT AS place,
    row_id, provider, symbol, bar_interval, start_time,
    close, close_spot, inflow_volume, median_usd, close_oi
FROM {{align_sources}}
QUALIFY place <= 5
