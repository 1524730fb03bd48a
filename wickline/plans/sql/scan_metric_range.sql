SELECT metric, row_id, symbol, start_time, if(isnan(reading), NULL, reading) AS reading
FROM (
    SELECT 'inflow' AS metric, row_id, symbol, start_time, inflow_volume AS reading
    FROM exchange_flows
    UNION ALL
    SELECT 'utxo_median', row_id, symbol, start_time, median_usd FROM utxo_values
    UNION ALL
    SELECT 'open_interest', row_id, symbol, start_time,
        if(is_number, TRY_CAST(text AS DOUBLE), NULL)
    FROM {{open_interest_texts}}
    WHERE column_name = 'close'
)
WHERE epoch_ms(start_time) >= '2024-12-25' AND epoch_ms(start_time) < '2025-01-01'
