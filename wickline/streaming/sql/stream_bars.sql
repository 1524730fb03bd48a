SELECT provider, symbol, bar_interval, start_time, message_id, open, high, low, close, volume
FROM {{feed_to_bars}}
WHERE NOT isnan(open + high + low + close + volume)
QUALIFY row_number() OVER (
    PARTITION BY provider, symbol, bar_interval, start_time ORDER BY message_id, point_no) = 1
