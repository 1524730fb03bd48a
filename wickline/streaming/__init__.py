"""Structured Streaming jobs that incrementally update stored tables from the raw tables.

There are two kinds. `candles`, `sentiment`, `equity` and `signals` accept arbitrarily late data and
correct earlier output. They use their stored tables as state: each micro-batch reads only the
affected partitions and is idempotent.

`deliveries` and `closed_hours` enforce an arrival deadline, and their output is append-only. Their
state is in Spark's state store, bounded by a watermark, and late records are quarantined.

Results are independent of micro-batch boundaries and restarts. Run a job again with the same
`output_dir` to resume it.
"""
