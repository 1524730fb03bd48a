SELECT * FROM {{candle_bars}}
QUALIFY row_number() OVER (
    PARTITION BY provider, symbol, bar_interval, start_time
    ORDER BY fetched_at DESC, row_id DESC) = 1
