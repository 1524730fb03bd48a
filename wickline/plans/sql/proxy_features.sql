WITH framed AS (
    SELECT *,
        (volume - mean_168) / nullif(std_168, 0) AS z,
        close / nullif(lag(close, 24) OVER w, 0)
            - volume / nullif(lag(volume, 24) OVER w, 0) AS gap
    FROM {{volume_moments}}
    WINDOW
        w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
)
SELECT row_id, provider, symbol, bar_interval, start_time,
    z AS volume_zscore,
    CASE WHEN z > 3 THEN 3 WHEN z < -3 THEN -3 ELSE z END AS synthetic_exchange_flow,
    gap AS pv_divergence,
    if(count(gap) OVER w48 = 48, avg(gap) OVER w48, NULL) AS synthetic_whale_activity
FROM framed
WINDOW
    w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id),
    w48 AS (w ROWS 47 PRECEDING)
