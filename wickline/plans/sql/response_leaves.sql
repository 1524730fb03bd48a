WITH leaves AS (
    SELECT records.*, node.type AS kind, node.atom ->> '$' AS text,
        replace(replace(node.fullkey[3:], '"', ''), '.', '_') AS field
    FROM {{response_records}} AS records, json_tree(record) AS node
    WHERE node.type <> 'OBJECT'
        AND node.fullkey <> '$.start_time' AND NOT contains(node.fullkey, '[')
)
SELECT response_id, record_no, provider, endpoint, symbol, bar_interval, start_time, field,
    if(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
        TRY_CAST(text AS DOUBLE), NULL) AS number_value,
    if(number_value IS NULL AND kind IN ('VARCHAR', 'BOOLEAN'), text, NULL) AS text_value
FROM leaves
