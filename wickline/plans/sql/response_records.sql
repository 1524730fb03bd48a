SELECT *, TRY_CAST(record ->> '$.start_time' AS BIGINT) AS start_time
FROM (
    SELECT response_id, fetched_at, provider, endpoint, symbol, bar_interval,
        (generate_subscripts(elements, 1) - 1)::INT AS record_no,
        unnest(elements) AS record
    FROM {{judged_responses}}
)
WHERE json_type(record, '$.start_time') IN ('BIGINT', 'UBIGINT') AND start_time IS NOT NULL
