WITH positions AS {{fixed_positions}},
islands AS (
    SELECT *, lead(start_time) OVER w AS next_time,
        row_number() OVER w
            - row_number() OVER (PARTITION BY run_id, position ORDER BY start_time, row_id)
            AS island,
        row_number() OVER w AS bar_no
    FROM {{ledger_of_positions}}
    WINDOW w AS (PARTITION BY run_id ORDER BY start_time, row_id)
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(bar_no)) AS trade_no, position,
    min(start_time) AS entry_time,
    last(next_time ORDER BY bar_no) AS exit_time,
    count(*) AS bars_held,
    product(1 + coalesce(strategy_return, 0)) - 1 AS trade_return
FROM islands
WHERE position <> 0
GROUP BY run_id, position, island
