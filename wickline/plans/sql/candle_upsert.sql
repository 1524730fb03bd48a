SELECT provider, symbol, bar_interval, start_time, row_id, open, high, low, close, volume
FROM {{current_candles}}
