SELECT row_id, provider, symbol, bar_interval, start_time,
    mean_12 + 2 * std_12 AS close_bb_upper_12h,
    mean_24 + 2 * std_24 AS close_bb_upper_24h,
    mean_48 + 2 * std_48 AS close_bb_upper_48h,
    mean_96 + 2 * std_96 AS close_bb_upper_96h,
    mean_12 - 2 * std_12 AS close_bb_lower_12h,
    mean_24 - 2 * std_24 AS close_bb_lower_24h,
    mean_48 - 2 * std_48 AS close_bb_lower_48h,
    mean_96 - 2 * std_96 AS close_bb_lower_96h,
    4 * std_12 / nullif(mean_12, 0) AS close_bb_width_12h,
    4 * std_24 / nullif(mean_24, 0) AS close_bb_width_24h,
    4 * std_48 / nullif(mean_48, 0) AS close_bb_width_48h,
    4 * std_96 / nullif(mean_96, 0) AS close_bb_width_96h
FROM {{close_moments}}
