WITH candles AS (SELECT 0 AS row_id, * FROM {{stream_bars}})
SELECT * EXCLUDE (row_id) FROM {{candle_feature_table}}
