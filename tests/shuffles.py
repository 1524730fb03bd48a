"""Helpers for inspecting which columns a physical plan shuffles."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from wickline.sources import store

_explain_lock = Lock()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with _explain_lock, redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\s+Input.*$", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def watching_writes(
    session: SparkSession, column: str
) -> Iterator[list[list[set[str]]]]:
    """Record `get_shuffle_columns` for each stored table write in `session` that has `column`."""
    original_writer, writes = store._writer, []

    def spy_writer(df: DataFrame):
        if df.sparkSession is session and column in df.columns:
            writes.append(get_shuffle_columns(df))
        return original_writer(df)

    with patch.object(store, "_writer", spy_writer):
        yield writes
