WITH positions AS (
    SELECT * REPLACE (struct_pack(run_id, cost_bp) AS account, cost_bp / 10000 AS cost)
    FROM (SELECT *, unnest([0, 2, 5, 10, 20]) AS cost_bp FROM {{fixed_positions}})
)
SELECT unnest(account), * EXCLUDE (account) FROM {{metrics_of_positions}}
