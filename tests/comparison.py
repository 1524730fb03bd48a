"""Helpers for comparing a job's output with the result of its reference SQL."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wickline.statements import render_statement


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


@cache
def stated(data_dir: str | Path, name: str) -> pa.Table:
    """Run one of the library's SQL statements by name and cache the result."""
    return query(data_dir, render_statement(name))


def write_forecast_runs(bars: pd.DataFrame, output_dir: Path) -> pd.DataFrame:
    """Write bars as `forecast_runs`, one run per series, so run-level SQL can query them."""
    runs = bars.assign(
        run_id=bars.groupby(["provider", "symbol", "bar_interval"]).ngroup()
    )
    base_columns = ["row_id", "run_id", "symbol", "start_time", "close", "forecast"]
    runs.filter([*base_columns, "regime", "regime_pred"]).to_parquet(
        output_dir / "forecast_runs.parquet"
    )
    return runs


def count_rows_by_file(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory, including unreferenced files."""
    return {
        path: pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    }


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by `tolerance`."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        while pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls of {name}"
        )
        actual_col, expected_col = (
            col.drop_null().to_numpy(zero_copy_only=False)
            for col in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance / 10, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, name)


def _strip_timezones(table: pa.Table) -> pa.Table:
    """Drop the UTC time zone from timestamp columns, since DuckDB does not attach one."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"{format_type(data_type.value_type)}[]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
