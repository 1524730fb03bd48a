WITH topics AS (
    SELECT DISTINCT message_id, local_timestamp_ms, points,
        regexp_extract(
            regexp_replace(topic, '\?([^&]*)&(symbol=[^&]*)$', '?\2&\1'),
            '^([^|?&=]+)\|([^|?&=]+)\?symbol=([^|?&=]+)&([^&]+)$',
            ['provider', 'endpoint', 'symbol', 'period']) AS parsed
    FROM feed_messages
)
SELECT *
FROM (
    SELECT message_id, local_timestamp_ms, parsed.*,
        (generate_subscripts(points, 1) - 1)::INT AS point_no,
        unnest(points, recursive := true)
    FROM topics
)
WHERE start_time IS NOT NULL
