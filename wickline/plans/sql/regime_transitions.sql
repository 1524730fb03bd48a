WITH steps AS (
    SELECT run_id, regime AS from_regime, lead(regime) OVER w AS to_regime
    FROM {{run_bars}}
    WHERE regime IS NOT NULL
    WINDOW w AS (PARTITION BY run_id ORDER BY start_time, row_id)
)
SELECT run_id, from_regime, to_regime, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, from_regime) AS probability
FROM steps
WHERE to_regime IS NOT NULL
GROUP BY run_id, from_regime, to_regime
