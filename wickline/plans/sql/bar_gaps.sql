SELECT provider, symbol, bar_interval,
    lag(start_time) OVER (PARTITION BY provider, symbol, bar_interval ORDER BY start_time)
        AS last_before,
    start_time AS first_after,
    (first_after - last_before) // length_ms - 1 AS missing_bars
FROM (SELECT DISTINCT provider, symbol, bar_interval, start_time FROM {{candle_bars}})
JOIN {{interval_lengths}} USING (bar_interval)
QUALIFY first_after - last_before >= 2 * length_ms
