SELECT provider, symbol, bar_interval, source,
    count(*) FILTER (shift = 0) AS n_exact,
    count(*) FILTER (shift < 0) AS n_past,
    count(*) FILTER (shift > 0) AS n_future,
    count(*) FILTER (shift IS NULL) AS n_unmatched,
    coalesce(max(shift) FILTER (shift > 0), 0) AS max_lead_ms,
    coalesce(max(-shift) FILTER (shift < 0), 0) AS max_age_ms
FROM (
    SELECT *, unnest(['spot', 'flows', 'chain', 'oi']) AS source,
        unnest([start_time_spot, start_time_flows, start_time_chain, start_time_oi]) - start_time
            AS shift
    FROM {{align_sources}}
)
GROUP BY ALL
