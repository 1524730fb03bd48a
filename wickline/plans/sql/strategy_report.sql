WITH positions AS {{fixed_positions}}
SELECT account AS run_id, * EXCLUDE (account) FROM {{metrics_of_positions}}
