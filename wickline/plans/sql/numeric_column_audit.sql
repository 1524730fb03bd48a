SELECT symbol, column_name,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (is_number) AS n_numeric,
    count(*) FILTER (NOT missing AND NOT is_number) AS n_bad,
    n_bad = 0 AS convertible,
    first(text ORDER BY start_time, row_id) FILTER (NOT missing AND NOT is_number) AS first_bad
FROM {{open_interest_texts}}
GROUP BY symbol, column_name
