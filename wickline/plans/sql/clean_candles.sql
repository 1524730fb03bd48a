SELECT row_id, provider, symbol, bar_interval, start_time, epoch_ms(start_time) AS datetime,
    row_number() OVER w - 1 AS bar_no, open, high, low, close, volume
FROM {{candle_bars}}
WINDOW w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
