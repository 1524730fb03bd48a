SELECT message_id, point_no, provider, symbol, bar_interval, start_time,
    start_time + length_ms - 1000 AS end_time, open, high, low, close, volume
FROM {{feed_points}}
JOIN {{interval_lengths}} ON period = 'interval=' || bar_interval
WHERE endpoint = 'candle'
