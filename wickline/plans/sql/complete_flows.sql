SELECT * FROM exchange_flows
WHERE end_time IS NOT NULL AND confirmed IS NOT NULL AND NOT isnan(inflow_volume + inflow_mean)
