SELECT symbol, epoch_ms(date_trunc('hour', posted_at)) AS hour_start,
    count(*) AS n_posts,
    avg(action_score) FILTER (NOT isnan(action_score)) AS mean_score,
    count(*) FILTER (lower(trim(sentiment_class, ' ')) = 'positive') AS n_positive,
    count(*) FILTER (lower(trim(sentiment_class, ' ')) = 'neutral') AS n_neutral,
    count(*) FILTER (lower(trim(sentiment_class, ' ')) = 'negative') AS n_negative
FROM (SELECT DISTINCT * FROM sentiment_posts WHERE symbol IS NOT NULL AND posted_at IS NOT NULL)
GROUP BY ALL
