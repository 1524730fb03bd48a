WITH changes AS (
    SELECT *, 100 * (close / nullif(lag(close) OVER w, 0) - 1) AS close_pct_change
    FROM {{candle_bars}}
    WINDOW w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
),
bounds AS (
    SELECT provider, symbol, bar_interval,
        quantile_cont(close_pct_change, [0.01, 0.99]) AS of_change,
        quantile_cont(volume, [0.01, 0.99]) AS of_volume
    FROM changes
    GROUP BY ALL
)
SELECT row_id, provider, symbol, bar_interval, start_time, close_pct_change,
    CASE WHEN close_pct_change IS NOT NULL
        THEN least(greatest(close_pct_change, of_change[1]), of_change[2]) END AS change_clipped,
    volume,
    least(greatest(volume, of_volume[1]), of_volume[2]) AS volume_clipped
FROM changes
JOIN bounds USING (provider, symbol, bar_interval)
