-- Reads `positions`, which the enclosing statement defines. Each `account` is traded by itself.
WITH moves AS (
    SELECT *, lead(close) OVER w / nullif(close, 0) - 1 AS price_return,
        abs(position - lag(position) OVER w) AS turnover,
        if(price_return IS NULL, 0, position) AS held
    FROM positions
    WINDOW w AS (PARTITION BY account ORDER BY start_time, row_id)
),
returns AS (
    SELECT *, position * price_return - cost * abs(held) * (
            (held <> lag(held, 1, 0) OVER w)::INT + (held <> lead(held, 1, 0) OVER w)::INT
        ) AS strategy_return
    FROM moves
    WINDOW w AS (PARTITION BY account ORDER BY start_time, row_id)
),
compounded AS (
    SELECT *, product(1 + coalesce(strategy_return, 0)) OVER w AS equity
    FROM returns
    WINDOW w AS (PARTITION BY account ORDER BY start_time, row_id)
)
SELECT *, (equity - max(equity) OVER w) / nullif(max(equity) OVER w, 0) AS drawdown
FROM compounded
WINDOW w AS (PARTITION BY account ORDER BY start_time, row_id)
