WITH kept AS (
    SELECT bar.run_id, bar.start_time, runs.symbol, bar.close,
        signal_strength * CASE
            WHEN bar.regime_pred = 1 AND signal = 1 THEN 1
            WHEN bar.regime_pred = 2 AND signal = -1 THEN -1
            ELSE 0
        END AS stake
    FROM {{run_bars}} AS bar
    JOIN {{adaptive_signals}} USING (row_id)
    JOIN forecast_runs AS runs USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY bar.run_id, bar.start_time ORDER BY row_id DESC) = 1
),
weighted AS (
    SELECT start_time, symbol,
        coalesce(lead(close) OVER run / nullif(close, 0) - 1, 0) AS bar_return,
        stake / count(DISTINCT symbol) OVER (PARTITION BY start_time)
            / count(*) OVER (PARTITION BY start_time, symbol) AS weight
    FROM kept
    WINDOW run AS (PARTITION BY run_id ORDER BY start_time)
),
times AS (
    SELECT start_time, count(DISTINCT symbol) AS n_symbols, count(*) AS n_runs,
        sum(weight) AS net_exposure, sum(abs(weight)) AS gross_exposure,
        sum(weight * bar_return) AS portfolio_return
    FROM weighted
    GROUP BY start_time
),
compounded AS (
    SELECT *, product(1 + portfolio_return) OVER (ORDER BY start_time) AS equity FROM times
)
SELECT *, (equity - max(equity) OVER w) / nullif(max(equity) OVER w, 0) AS drawdown
FROM compounded
WINDOW w AS (ORDER BY start_time)
