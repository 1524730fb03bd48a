WITH ledger AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY message_id, point_no) AS row_id,
        coalesce(fault, if(row_number() OVER copies = 1, 'accepted', 'replay')) AS outcome
    FROM {{judged_deliveries}}
    WINDOW copies AS (
        PARTITION BY provider, symbol, bar_interval, start_time, fault
        ORDER BY arrived, message_id, point_no
    )
),
candles AS (SELECT * FROM ledger WHERE outcome = 'accepted')
SELECT message_id, point_no, ledger.provider, ledger.symbol, ledger.bar_interval,
    ledger.start_time, ledger.close, outcome, close_pct_change, close_rsi_24h, close_bb_width_96h,
    atr_24h, volume_zscore_24h, synthetic_funding_ma, illiquidity_zscore
FROM ledger
LEFT JOIN {{candle_feature_table}} USING (row_id)
