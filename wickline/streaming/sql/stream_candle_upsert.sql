WITH live AS (
    SELECT * FROM {{feed_to_bars}}
    WHERE NOT isnan(open + high + low + close + volume)
    QUALIFY row_number() OVER (
        PARTITION BY provider, symbol, bar_interval, start_time
        ORDER BY message_id DESC, point_no DESC) = 1
)
SELECT provider, symbol, bar_interval, start_time, 'feed' AS origin, open, high, low, close, volume
FROM live
UNION ALL
SELECT provider, symbol, bar_interval, start_time, 'history', open, high, low, close, volume
FROM {{current_candles}}
ANTI JOIN live USING (provider, symbol, bar_interval, start_time)
