SELECT DISTINCT provider, symbol, bar_interval, start_time, open, high, low, close, volume
FROM {{judged_deliveries}}
WHERE fault IS NULL
