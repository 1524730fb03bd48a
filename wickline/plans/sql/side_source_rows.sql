SELECT 'spot' AS source, row_id, symbol, start_time, close AS number, NULL AS text
FROM {{candle_bars}}
WHERE provider = 'belun-spot' AND bar_interval = '1h'
UNION ALL SELECT 'flows', row_id, symbol, start_time, inflow_volume, NULL FROM {{complete_flows}}
UNION ALL SELECT 'chain', row_id, symbol, start_time, median_usd, NULL FROM {{complete_chain}}
UNION ALL SELECT 'oi', row_id, symbol, start_time, NULL, close FROM {{complete_open_interest}}
