SELECT *,
    coalesce(trim(text, ' '), '') = '' AS missing,
    regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') IS TRUE
        AS is_number
FROM (
    SELECT row_id, symbol, start_time,
        unnest(['open', 'high', 'low', 'close']) AS column_name,
        unnest([open, high, low, close]) AS text
    FROM open_interest
)
