SELECT provider, endpoint, symbol, bar_interval, range_start, range_end,
    count(*) AS attempts,
    last(response_id ORDER BY fetched_at, response_id) AS last_response_id,
    last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM {{judged_responses}}
GROUP BY ALL
HAVING count(elements) = 0
