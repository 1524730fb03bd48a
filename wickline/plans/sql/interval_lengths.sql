SELECT bar_interval,
    60000 * bar_interval[:-2]::BIGINT * CASE bar_interval[-1]
        WHEN 'm' THEN 1 WHEN 'h' THEN 60 WHEN 'd' THEN 1440 WHEN 'w' THEN 10080 ELSE 43200
    END AS length_ms
FROM unnest(split('1m 3m 5m 10m 15m 30m 1h 2h 4h 6h 12h 1d 3d 1w 1M', ' ')) AS known(bar_interval)
