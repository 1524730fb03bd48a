WITH chain AS {{complete_chain}},
times AS (
    SELECT symbol, start_time AS moment, min(row_id) AS lowest, max(row_id) AS highest
    FROM chain
    GROUP BY ALL
),
chosen AS (
    SELECT bar.row_id, provider, bar.symbol, bar_interval, start_time,
        if(past.moment IS NULL OR future.moment - start_time < start_time - past.moment,
            future.lowest, past.highest) AS match_row_id
    FROM {{candle_bars}} AS bar
    ASOF LEFT JOIN times AS past ON bar.symbol = past.symbol AND start_time >= past.moment
    ASOF LEFT JOIN times AS future ON bar.symbol = future.symbol AND start_time < future.moment
)
SELECT chosen.*, chain.start_time - chosen.start_time AS offset_ms, median_usd
FROM chosen
LEFT JOIN chain ON chain.row_id = match_row_id
