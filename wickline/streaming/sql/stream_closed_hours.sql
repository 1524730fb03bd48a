WITH points AS (
    SELECT *, epoch_ms(date_trunc('hour', epoch_ms(start_time))) AS hour_start
    FROM {{feed_points}}
    WHERE local_timestamp_ms BETWEEN hour_start AND hour_start + 7200000
        AND NOT isnan(if(endpoint = 'candle', open + high + low + close + volume, reading))
    QUALIFY row_number() OVER (
        PARTITION BY provider, endpoint, symbol, period, start_time ORDER BY message_id, point_no
    ) = 1
),
hours AS (
    SELECT provider, symbol, bar_interval, hour_start,
        arg_min(open, start_time) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, start_time) AS close, sum(volume) AS volume, count(*) AS n_bars
    FROM points
    JOIN {{interval_lengths}} ON period = 'interval=' || bar_interval
    WHERE endpoint = 'candle' AND length_ms <= 3600000
    GROUP BY ALL
),
inflows AS (
    SELECT symbol, hour_start, reading AS inflow
    FROM points
    WHERE provider = 'flowfeed' AND endpoint = 'inflow' AND period = 'window=hour'
        AND start_time = hour_start
),
sentiment_posts AS (
    SELECT *
    FROM main.sentiment_posts
    WHERE collected_at BETWEEN date_trunc('hour', posted_at)
        AND date_trunc('hour', posted_at) + INTERVAL 2 HOURS
)
SELECT hours.*, inflow, coalesce(n_posts, 0) AS n_posts, mean_score,
    coalesce(n_positive, 0) AS n_positive, coalesce(n_neutral, 0) AS n_neutral,
    coalesce(n_negative, 0) AS n_negative
FROM hours
LEFT JOIN inflows USING (symbol, hour_start)
LEFT JOIN {{hourly_sentiment}} USING (symbol, hour_start)
