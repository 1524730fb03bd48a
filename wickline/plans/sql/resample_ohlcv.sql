SELECT provider, symbol, bar_interval, target_interval,
    epoch_ms(time_bucket(width::INTERVAL, epoch_ms(start_time))) AS period_start,
    arg_min(open, start_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, start_time) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM (
    SELECT *,
        unnest(['4h', '1d', '1w', '1M']) AS target_interval,
        unnest(['4 hours', '1 day', '1 week', '1 month']) AS width
    FROM {{current_bars}}
    WHERE bar_interval IN ('1m', '3m', '5m', '10m', '15m', '30m', '1h')
)
GROUP BY ALL
