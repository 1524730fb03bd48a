-- The candle formulas, on stand-ins for columns that stayed text. Their features are then blanked.
WITH cleaned AS {{clean_open_interest}},
candles AS (
    SELECT row_id, '' AS provider, symbol, '' AS bar_interval, start_time, 1e0 AS volume,
        coalesce(COLUMNS(['open', 'high', 'low', 'close']), 1)
    FROM cleaned
),
features AS (
    SELECT computed.*,
        cleaned.open IS NOT NULL AS has_open,
        cleaned.high IS NOT NULL AS has_high,
        cleaned.low IS NOT NULL AS has_low,
        cleaned.close IS NOT NULL AS has_close
    FROM {{candle_feature_table}} AS computed
    JOIN cleaned USING (row_id)
)
SELECT row_id, symbol, start_time,
    if(has_open, COLUMNS('^open_.*'), NULL) AS "\0",
    if(has_high, COLUMNS('^high_.*'), NULL) AS "\0",
    if(has_low, COLUMNS('^low_.*'), NULL) AS "\0",
    if(has_close, COLUMNS('^close_(?:pct|ma|roc|rsi|bb|volatility).*'), NULL) AS "\0",
    if(has_high AND has_low AND has_close, tr, NULL) AS tr,
    if(has_high AND has_low AND has_close, atr_24h, NULL) AS atr_24h,
    if(has_high AND has_close, close_to_high_ratio, NULL) AS close_to_high_ratio,
    if(has_low AND has_close, close_to_low_ratio, NULL) AS close_to_low_ratio
FROM features
