WITH base AS {{base_bars}},
spans AS (
    SELECT symbol, source, min(start_time) AS earliest, max(start_time) AS latest
    FROM {{side_source_rows}}
    GROUP BY ALL
),
ranges AS (
    SELECT provider, symbol, bar_interval, (1 + count(source))::INT AS n_sources,
        if(n_sources = 5, max(greatest(earliest, base_first)), NULL) AS range_start,
        if(n_sources = 5, min(least(latest, base_last)), NULL) AS range_end
    FROM (
        SELECT provider, symbol, bar_interval,
            min(start_time) AS base_first, max(start_time) AS base_last
        FROM base
        GROUP BY ALL
    )
    LEFT JOIN spans USING (symbol)
    GROUP BY provider, symbol, bar_interval
)
SELECT ranges.*, count(*) AS base_rows,
    count(*) FILTER (start_time BETWEEN range_start AND range_end) AS kept_rows
FROM ranges
JOIN base USING (provider, symbol, bar_interval)
GROUP BY ALL
