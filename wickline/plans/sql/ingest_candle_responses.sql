SELECT response_id, record_no, provider, symbol, bar_interval, start_time,
    numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
    numbers[5] AS volume
FROM (
    SELECT *, [
        if(regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            TRY_CAST(x AS DOUBLE), NULL)
        FOR x IN json_extract_string(record, ['$.open', '$.high', '$.low', '$.close', '$.volume'])
    ] AS numbers
    FROM {{response_records}}
    WHERE endpoint = 'candle'
)
