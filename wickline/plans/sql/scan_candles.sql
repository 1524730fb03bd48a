SELECT row_id, provider, symbol, bar_interval, start_time, open, high, low, close, volume
FROM candles
WHERE provider = 'arvo-linear' AND symbol = 'ZORVUSD' AND bar_interval = '1h'
    AND epoch_ms(start_time) >= '2024-10-01' AND epoch_ms(start_time) < '2024-12-31'
