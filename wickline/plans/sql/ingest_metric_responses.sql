SELECT * EXCLUDE (bar_interval) FROM {{response_leaves}} WHERE endpoint <> 'candle'
