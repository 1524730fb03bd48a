SELECT provider, endpoint, outcome, count(*) AS responses,
    coalesce(sum(len(elements)), 0)::BIGINT AS records
FROM {{judged_responses}}
GROUP BY ALL
