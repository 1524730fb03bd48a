"""Nest input columns in a struct so they cannot collide with an operator's temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap_row(df: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Pack all columns of `df` into the struct `row`, and select `temp_cols` alongside it."""
    return df.select(struct("*").alias("row"), *temp_cols)


def unwrap_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the struct `row` and add `result_cols`, replacing any columns with the same names."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
