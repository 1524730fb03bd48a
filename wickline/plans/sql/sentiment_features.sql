WITH hours AS {{hourly_sentiment}},
timed AS (
    SELECT bar.*,
        if(past.hour_start IS NULL OR future.hour_start - start_time < start_time - past.hour_start,
            future.hour_start, past.hour_start) AS hour_start
    FROM {{candle_bars}} AS bar
    ASOF LEFT JOIN hours AS past ON bar.symbol = past.symbol AND start_time >= past.hour_start
    ASOF LEFT JOIN hours AS future ON bar.symbol = future.symbol AND start_time < future.hour_start
)
SELECT row_id, provider, symbol, bar_interval, start_time, hour_start AS sentiment_time,
    n_posts, mean_score, n_positive, n_neutral, n_negative
FROM timed
LEFT JOIN hours USING (symbol, hour_start)
