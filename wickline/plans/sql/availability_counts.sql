SELECT provider, symbol, bar_interval, oi_available,
    count(*) AS n_bars, min(start_time) AS first_time, max(start_time) AS last_time
FROM {{flagged_bars}}
GROUP BY ALL
