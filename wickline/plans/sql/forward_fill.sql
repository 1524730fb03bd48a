WITH numbers AS (
    SELECT *, if(is_number, TRY_CAST(text AS DOUBLE), NULL) AS own FROM {{open_interest_texts}}
),
filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (
        PARTITION BY symbol, column_name ORDER BY start_time, row_id) AS known
    FROM numbers
)
SELECT row_id, symbol, start_time,
    max(known) FILTER (column_name = 'open') AS open,
    max(known) FILTER (column_name = 'high') AS high,
    max(known) FILTER (column_name = 'low') AS low,
    max(known) FILTER (column_name = 'close') AS close,
    (count(known) - count(own))::INT AS n_filled
FROM filled
GROUP BY ALL
