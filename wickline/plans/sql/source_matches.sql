-- For every base bar in its common range and every further source, the row that it is merged with.
WITH wanted AS (
    SELECT row_id, symbol, start_time, range_start, range_end,
        unnest(['spot', 'flows', 'chain', 'oi']) AS source
    FROM {{base_bars}}
    JOIN {{common_time_range}} USING (provider, symbol, bar_interval)
    WHERE start_time BETWEEN range_start AND range_end
),
times AS (
    SELECT source, symbol, start_time AS moment, min(row_id) AS lowest, max(row_id) AS highest
    FROM {{side_source_rows}}
    GROUP BY ALL
)
SELECT row_id, wanted.source,
    if(past.moment >= range_start, start_time - past.moment, NULL) AS behind,
    if(future.moment <= range_end, future.moment - start_time, NULL) AS ahead,
    CASE
        WHEN behind <= coalesce(ahead, behind) THEN past.highest
        WHEN ahead IS NOT NULL THEN future.lowest
    END AS match_id
FROM wanted
ASOF LEFT JOIN times AS past
    ON wanted.source = past.source AND wanted.symbol = past.symbol AND start_time >= past.moment
ASOF LEFT JOIN times AS future
    ON wanted.source = future.source AND wanted.symbol = future.symbol
    AND start_time < future.moment
