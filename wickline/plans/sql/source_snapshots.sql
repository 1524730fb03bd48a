SELECT source, symbol,
    count(*) AS n_rows, min(start_time) AS first_time, max(start_time) AS last_time
FROM (
    SELECT 'perp' AS source, symbol, start_time FROM candles WHERE provider LIKE '%-linear'
    UNION ALL
    SELECT 'spot', symbol, start_time FROM candles
    WHERE provider = 'belun-spot' AND bar_interval = '1h'
    UNION ALL SELECT 'flows', symbol, start_time FROM exchange_flows
    UNION ALL SELECT 'chain', symbol, start_time FROM utxo_values
    UNION ALL SELECT 'oi', symbol, start_time FROM open_interest
)
WHERE epoch_ms(start_time) >= DATE '2025-01-01' - if(source = 'oi', 730, 1460)
    AND epoch_ms(start_time) < DATE '2025-01-01'
GROUP BY ALL
