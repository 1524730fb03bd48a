SELECT * FROM {{candle_bars}}
WHERE provider LIKE '%-linear' AND trim(symbol, ' ') <> '' AND trim(bar_interval, ' ') <> ''
