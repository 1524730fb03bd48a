WITH verdicts AS (
    SELECT symbol,
        bool_or(convertible AND column_name = 'open') AS open_converts,
        bool_or(convertible AND column_name = 'high') AS high_converts,
        bool_or(convertible AND column_name = 'low') AS low_converts,
        bool_or(convertible AND column_name = 'close') AS close_converts
    FROM {{numeric_column_audit}}
    GROUP BY symbol
)
SELECT row_id, symbol, start_time, epoch_ms(start_time) AS datetime,
    row_number() OVER (PARTITION BY symbol ORDER BY start_time, row_id) - 1 AS bar_no,
    if(open_converts, TRY_CAST(raw.open AS DOUBLE), NULL) AS open,
    if(high_converts, TRY_CAST(raw.high AS DOUBLE), NULL) AS high,
    if(low_converts, TRY_CAST(raw.low AS DOUBLE), NULL) AS low,
    if(close_converts, TRY_CAST(raw.close AS DOUBLE), NULL) AS close,
    if(open_converts, NULL, raw.open) AS open_text,
    if(high_converts, NULL, raw.high) AS high_text,
    if(low_converts, NULL, raw.low) AS low_text,
    if(close_converts, NULL, raw.close) AS close_text
FROM {{complete_open_interest}} AS raw
JOIN verdicts USING (symbol)
