SELECT symbol,
    row_number() OVER (rivals ORDER BY meets_criteria DESC, sharpe DESC NULLS LAST, run_id)::INT
        AS place,
    run_id, sharpe, max_drawdown, meets_criteria,
    count(*) OVER rivals AS n_runs,
    count(*) FILTER (meets_criteria) OVER rivals AS n_accepted
FROM {{strategy_report}}
JOIN (SELECT run_id, arg_min(symbol, row_id) AS symbol FROM forecast_runs GROUP BY run_id)
    USING (run_id)
WINDOW rivals AS (PARTITION BY symbol)
QUALIFY place <= 3
