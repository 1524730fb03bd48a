SELECT base.row_id, provider, base.symbol, bar_interval, base.start_time, close,
    max(side.start_time) FILTER (side.source = 'spot') AS start_time_spot,
    max(number) FILTER (side.source = 'spot') AS close_spot,
    max(side.start_time) FILTER (side.source = 'flows') AS start_time_flows,
    max(number) FILTER (side.source = 'flows') AS inflow_volume,
    max(side.start_time) FILTER (side.source = 'chain') AS start_time_chain,
    max(number) FILTER (side.source = 'chain') AS median_usd,
    max(side.start_time) FILTER (side.source = 'oi') AS start_time_oi,
    max(text) FILTER (side.source = 'oi') AS close_oi
FROM {{base_bars}} AS base
JOIN {{source_matches}} AS matches USING (row_id)
LEFT JOIN {{side_source_rows}} AS side ON side.source = matches.source AND side.row_id = match_id
GROUP BY ALL
