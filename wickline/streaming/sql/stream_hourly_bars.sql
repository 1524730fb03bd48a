SELECT provider, symbol, bar_interval,
    epoch_ms(date_trunc('hour', epoch_ms(start_time))) AS hour_start,
    arg_min(open, start_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, start_time) AS close, sum(volume) AS volume, count(*) AS n_bars,
    sum(length_ms) = 3600000 AS complete
FROM {{stream_bars}}
JOIN {{interval_lengths}} USING (bar_interval)
WHERE bar_interval LIKE '%m'
GROUP BY ALL
