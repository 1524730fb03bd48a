WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM api_responses
)
SELECT *,
    CASE
        WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
    END AS elements,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'malformed'
        WHEN elements IS NULL THEN 'no_data'
        WHEN len(elements) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM parsed
