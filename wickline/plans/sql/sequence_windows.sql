SELECT row_id, provider, symbol, bar_interval, start_time,
    min(start_time) OVER earlier AS window_start,
    list([close_pct_change, close_volatility_24h, volume_momentum_24h]) OVER earlier AS inputs,
    close AS target
FROM {{model_inputs}}
NATURAL JOIN {{flagged_bars}}
WHERE oi_available = 1
WINDOW earlier AS (
    PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id
    ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY sum(usable::INT) OVER earlier = 24
