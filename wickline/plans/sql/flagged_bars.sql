SELECT bar.*, coalesce(oi.start_time >= bar.start_time - 3600000, false)::INT AS oi_available
FROM {{candle_bars}} AS bar
ASOF LEFT JOIN (SELECT * FROM {{complete_open_interest}} WHERE trim(symbol, ' ') <> '') AS oi
    ON bar.symbol = oi.symbol AND bar.start_time + 3600000 >= oi.start_time
