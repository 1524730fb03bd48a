SELECT 'candles' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE candles))::INT AS n_columns,
    (SELECT count(*) FROM {{candle_bars}}
        WHERE trim(provider, ' ') <> '' AND trim(symbol, ' ') <> ''
            AND trim(bar_interval, ' ') <> ''
    ) AS complete_rows,
    count(DISTINCT symbol) AS n_symbols, min(start_time) AS first_time, max(start_time) AS last_time
FROM candles
UNION ALL
SELECT 'exchange_flows' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE exchange_flows))::INT AS n_columns,
    (SELECT count(*) FROM {{complete_flows}}
        WHERE trim(symbol, ' ') <> ''
    ) AS complete_rows,
    count(DISTINCT symbol) AS n_symbols, min(start_time) AS first_time, max(start_time) AS last_time
FROM exchange_flows
UNION ALL
SELECT 'utxo_values' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE utxo_values))::INT AS n_columns,
    (SELECT count(*) FROM {{complete_chain}}
        WHERE trim(symbol, ' ') <> ''
    ) AS complete_rows,
    count(DISTINCT symbol) AS n_symbols, min(start_time) AS first_time, max(start_time) AS last_time
FROM utxo_values
UNION ALL
SELECT 'open_interest' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE open_interest))::INT AS n_columns,
    (SELECT count(*) FROM {{complete_open_interest}}
        WHERE trim(symbol, ' ') <> ''
    ) AS complete_rows,
    count(DISTINCT symbol) AS n_symbols, min(start_time) AS first_time, max(start_time) AS last_time
FROM open_interest
