SELECT row_id, provider, symbol, bar_interval, start_time,
    row_number() OVER (series ORDER BY start_time, row_id) - 1 AS sample_no,
    if(sample_no < 4 * count(*) OVER series // 5, 'train', 'validation') AS split
FROM {{sequence_windows}}
WINDOW series AS (PARTITION BY provider, symbol, bar_interval)
