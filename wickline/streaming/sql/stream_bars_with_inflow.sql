WITH inflows AS (
    SELECT symbol, start_time AS inflow_time, first(reading ORDER BY message_id, point_no) AS inflow
    FROM {{feed_points}}
    WHERE provider = 'flowfeed' AND endpoint = 'inflow' AND period = 'window=hour'
        AND NOT isnan(reading)
    GROUP BY ALL
)
SELECT provider, symbol, bar_interval, start_time, close, inflow_time, inflow
FROM (
    SELECT *, epoch_ms(date_trunc('hour', epoch_ms(start_time))) - 3600000 AS inflow_time
    FROM {{stream_bars}}
)
LEFT JOIN inflows USING (symbol, inflow_time)
