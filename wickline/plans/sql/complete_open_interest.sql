SELECT * FROM open_interest
WHERE t IS NOT NULL
    AND trim(open, ' ') <> '' AND trim(high, ' ') <> ''
    AND trim(low, ' ') <> '' AND trim(close, ' ') <> ''
