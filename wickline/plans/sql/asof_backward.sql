WITH flows AS (
    SELECT * FROM {{complete_flows}}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, start_time)
),
fresh AS (
    SELECT bar.row_id, flows.row_id AS match_row_id, bar.start_time - flows.start_time AS age_ms,
        inflow_volume, inflow_mean
    FROM {{candle_bars}} AS bar
    ASOF JOIN flows ON bar.symbol = flows.symbol AND bar.start_time >= flows.start_time
    WHERE age_ms <= 6 * 3600000
)
SELECT row_id, provider, symbol, bar_interval, start_time, fresh.* EXCLUDE (row_id)
FROM {{candle_bars}}
LEFT JOIN fresh USING (row_id)
