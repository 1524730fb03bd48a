WITH positions AS {{fixed_positions}}
SELECT row_id, run_id, start_time, position, price_return, strategy_return, equity, drawdown
FROM {{ledger_of_positions}}
