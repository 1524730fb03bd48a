SELECT * FROM candles WHERE NOT isnan(open + high + low + close + volume)
