WITH readings AS MATERIALIZED (
    SELECT provider, endpoint, bar_interval, symbol, field, start_time, response_id, record_no,
        [provider, endpoint, bar_interval, symbol, field] AS track, max(number_value) AS reading
    FROM {{response_leaves}}
    WHERE isfinite(number_value) AND field NOT IN ('end_time', 't')
    GROUP BY ALL
),
moves AS (
    SELECT *, row_number() OVER w AS place, lag(reading) OVER w AS previous,
        coalesce(reading - previous, 0) AS step
    FROM readings
    WINDOW w AS (PARTITION BY track ORDER BY start_time, response_id, record_no)
),
features AS (
    SELECT track, place, start_time AS match_time, reading,
        100 * (reading / nullif(previous, 0) - 1) AS pct_change,
        if(place >= 20, avg(reading) OVER (w ROWS 19 PRECEDING), NULL) AS ma_20,
        if(place >= 24 AND regexp_matches(field, 'close|price'), 100, NULL)
            * sum(greatest(step, 0)) OVER w24 / nullif(sum(abs(step)) OVER w24, 0) AS rsi_24h,
        if(place >= 24 AND contains(field, 'volume')
                AND min(reading) OVER w24 < max(reading) OVER w24,
            (reading - avg(reading) OVER w24) / stddev_samp(reading) OVER w24, NULL) AS zscore_24h
    FROM moves
    WINDOW w AS (PARTITION BY track ORDER BY place), w24 AS (w ROWS 23 PRECEDING)
),
times AS (
    SELECT track, start_time AS moment, min(place) AS lowest, max(place) AS highest
    FROM moves
    GROUP BY ALL
),
ranges AS (
    SELECT symbol, max(first_time) AS range_start, min(last_time) AS range_end
    FROM (
        SELECT symbol, min(start_time) AS first_time, max(start_time) AS last_time
        FROM readings
        GROUP BY symbol, provider, endpoint, bar_interval
    )
    GROUP BY symbol
),
asking AS (
    SELECT *
    FROM (
        SELECT DISTINCT symbol, start_time
        FROM readings
        WHERE (provider, endpoint, bar_interval, field) = ('arvo-linear', 'candle', '1h', 'close')
    )
    JOIN (SELECT DISTINCT provider, endpoint, bar_interval, symbol, field, track FROM readings)
        USING (symbol)
),
chosen AS (
    SELECT asking.*,
        if(past.moment IS NULL OR future.moment - start_time < start_time - past.moment,
            future.lowest, past.highest) AS place
    FROM asking
    ASOF LEFT JOIN times AS past ON asking.track = past.track AND start_time >= past.moment
    ASOF LEFT JOIN times AS future ON asking.track = future.track AND start_time < future.moment
)
SELECT symbol, start_time, provider, endpoint, bar_interval, field,
    features.* EXCLUDE (track, place),
    start_time BETWEEN range_start AND range_end AS in_common_range
FROM chosen
JOIN features USING (track, place)
JOIN ranges USING (symbol)
