WITH incoming AS (
    SELECT parsed.*, fetched_at
    FROM {{ingest_candle_responses}} AS parsed
    JOIN api_responses USING (response_id)
    WHERE open + high + low + close + volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parsed.provider, parsed.symbol, parsed.bar_interval, start_time
        ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
)
SELECT provider, symbol, bar_interval, start_time,
    if(known.row_id IS NULL, 'insert', 'update') AS action, response_id,
    incoming.open, incoming.high, incoming.low, incoming.close, incoming.volume
FROM incoming
LEFT JOIN {{current_candles}} AS known USING (provider, symbol, bar_interval, start_time)
WHERE known.row_id IS NULL OR incoming.fetched_at >= known.fetched_at AND (
    incoming.open IS DISTINCT FROM known.open
    OR incoming.high IS DISTINCT FROM known.high
    OR incoming.low IS DISTINCT FROM known.low
    OR incoming.close IS DISTINCT FROM known.close
    OR incoming.volume IS DISTINCT FROM known.volume)
