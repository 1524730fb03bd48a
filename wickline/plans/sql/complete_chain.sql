SELECT * FROM utxo_values WHERE t IS NOT NULL AND NOT isnan(median_usd)
