WITH compared AS (
    SELECT *,
        start_time BETWEEN min(start_time) FILTER (live IS NOT NULL) OVER series
            AND max(start_time) FILTER (live IS NOT NULL) OVER series AS heard
    FROM (SELECT *, [open, high, low, close, volume] AS live FROM {{stream_bars}})
    FULL JOIN (SELECT *, [open, high, low, close, volume] AS fetched FROM {{current_bars}})
        USING (provider, symbol, bar_interval, start_time)
    WINDOW series AS (PARTITION BY provider, symbol, bar_interval)
)
SELECT provider, symbol, bar_interval,
    count(*) FILTER (live = fetched) AS n_equal,
    count(*) FILTER (live <> fetched) AS n_different,
    count(*) FILTER (fetched IS NULL) AS n_live_only,
    count(*) FILTER (live IS NULL) AS n_stored_only
FROM compared
WHERE heard
GROUP BY ALL
