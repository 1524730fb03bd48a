WITH targeted AS (
    SELECT * EXCLUDE (open, high, low, close, volume,
            close_volatility_24h, close_volatility_48h, close_volatility_96h),
        lead(close) OVER w AS target
    FROM {{candle_feature_table}}
    WINDOW w AS (PARTITION BY provider, symbol, bar_interval ORDER BY start_time, row_id)
),
candidates AS (
    UNPIVOT (SELECT * FROM targeted WHERE COLUMNS(*) IS NOT NULL)
    ON COLUMNS(* EXCLUDE (row_id, provider, symbol, bar_interval, start_time, target))
    INTO NAME feature VALUE x
),
scored AS (
    SELECT provider, symbol, bar_interval, feature,
        count(*) AS n_bars, least(1, greatest(-1, corr(x, target))) AS r
    FROM candidates
    GROUP BY ALL
    HAVING n_bars >= 30 AND min(x) < max(x) AND min(target) < max(target)
)
SELECT provider, symbol, bar_interval, feature,
    row_number() OVER (
        PARTITION BY provider, symbol, bar_interval ORDER BY abs(r) DESC, feature)::INT
        AS place,
    n_bars, r AS correlation,
    if(r * r = 1, 'infinity'::DOUBLE, (n_bars - 2) * r * r / (1 - r * r)) AS f_score
FROM scored
QUALIFY place <= 10
