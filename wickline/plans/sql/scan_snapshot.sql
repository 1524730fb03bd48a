SELECT *
FROM candles
WHERE provider = 'arvo-linear' AND bar_interval = '1h'
    AND start_time >= epoch_ms(TIMESTAMP '2024-12-01')
    AND start_time < epoch_ms(TIMESTAMP '2024-12-31')
