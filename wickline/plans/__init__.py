"""Batch jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` directory holds equivalent SQL queries used by the tests.
"""
