WITH bars AS (
    SELECT *, lag(close) OVER w AS previous_close
    FROM {{candle_bars}}
    WINDOW w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
)
SELECT provider, symbol, bar_interval, count(*) AS n_rows,
    count(*) - count(close) AS n_incomplete,
    count(start_time) - count(DISTINCT start_time) AS n_repeated,
    count(*) FILTER (NOT (open BETWEEN low AND high AND close BETWEEN low AND high))
        AS n_inconsistent,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_unpriced,
    count(*) FILTER (volume = 0) AS n_idle,
    count(*) FILTER (abs(close - previous_close) > 0.25 * abs(previous_close)) AS n_jumps
FROM (SELECT row_id, provider, symbol, bar_interval FROM candles)
NATURAL LEFT JOIN bars
GROUP BY ALL
