SELECT bar.*, local_timestamp_ms AS arrived,
    CASE
        WHEN isnan(bar.open + bar.high + bar.low + bar.close + bar.volume) IS NOT FALSE
            THEN 'incomplete'
        WHEN arrived IS NULL OR arrived < end_time + 1000 THEN 'mistimed'
        WHEN arrived > end_time + 1000 + 3600000 THEN 'late'
    END AS fault
FROM {{feed_to_bars}} AS bar
JOIN (SELECT DISTINCT message_id, local_timestamp_ms FROM feed_messages) USING (message_id)
