SELECT provider, symbol, bar_interval, input_name, count(*) AS n_values, avg(x) AS mean,
    if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (
    SELECT provider, symbol, bar_interval, unnest(triple) AS x,
        unnest(['close_pct_change', 'close_volatility_24h', 'volume_momentum_24h']) AS input_name
    FROM (SELECT provider, symbol, bar_interval, unnest(inputs) AS triple FROM {{sequence_windows}})
)
GROUP BY ALL
