WITH judged AS (
    SELECT *, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close,
        NOT isnan(forecast) AND previous_close IS NOT NULL AS scored,
        scored AND forecast <> close AND next_close <> close AS is_call
    FROM {{run_bars}}
    WINDOW w AS (PARTITION BY run_id ORDER BY start_time, row_id)
)
SELECT run_id,
    count(*) FILTER (scored) AS n_scored,
    avg((forecast - close) ** 2) FILTER (scored) AS mse,
    avg((previous_close - close) ** 2) FILTER (scored) AS naive_mse,
    count(*) FILTER (is_call) AS n_calls,
    avg(((forecast > close) = (next_close > close))::INT) FILTER (is_call) AS hit_rate
FROM judged
GROUP BY run_id
