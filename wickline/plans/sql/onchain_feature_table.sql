SELECT source, row_id, symbol, start_time,
    COLUMNS('inflow_volume_(pct|ma)'), COLUMNS('inflow_mean_'), COLUMNS('median_usd_'),
    COLUMNS('inflow_volume_(momentum|zscore)')
FROM (
    SELECT 'flows' AS source, * FROM {{flow_features}}
    UNION ALL BY NAME
    SELECT 'chain' AS source, * FROM {{chain_features}}
)
