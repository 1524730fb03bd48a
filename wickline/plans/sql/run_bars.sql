SELECT *, 0 AS cost,
    CASE WHEN NOT isnan(forecast) THEN 100 * (forecast / nullif(close, 0) - 1) END AS edge
FROM forecast_runs
WHERE NOT isnan(close)
