WITH periods (period, minutes) AS (
    VALUES ('window=min', 1), ('window=hour', 60), ('window=day', 1440),
        ('i=10m', 10), ('i=1h', 60), ('i=24h', 1440), ('i=1w', 10080), ('i=1month', 43200)
)
SELECT provider, endpoint, symbol, 60000 * minutes::BIGINT AS period_ms, start_time,
    start_time + 60000 * minutes::BIGINT - 1000 AS end_time,
    last(reading ORDER BY message_id, point_no) AS reading
FROM {{feed_points}}
JOIN periods USING (period)
WHERE endpoint <> 'candle' AND NOT isnan(reading)
GROUP BY ALL
