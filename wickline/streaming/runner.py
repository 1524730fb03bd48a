"""Utilities for processing a raw table as a stream of micro-batches."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.session import passing_checkpoints, apply_sql_defaults
from wickline.sources.files import HadoopDirectory
from wickline.sources.store import StoredTable, choose_period
from wickline.sources.tables import table_path


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available files in one batch and stops.

    `files_per_batch` limits the batch size. With an `interval` such as '1 minute', the stream
    polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class StreamSource:
    """A raw table with a declared schema."""

    table: str
    schema: str

    def period(self, spark: SparkSession, data_dir: str) -> int:
        """Return the partition period length for tables derived from this source."""
        return choose_period(spark, table_path(data_dir, self.table))

    def read(self, spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        path = table_path(data_dir, self.table)
        if not HadoopDirectory(spark, path).exists():
            raise FileNotFoundError(f"There is no table at {path}")
        reader = apply_sql_defaults(spark).readStream.schema(self.schema)
        if pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
        return reader.parquet(_to_glob_pattern(path))

    def follow(
        self,
        data_dir: str,
        pace: Pace,
        process_batch: Callable[[DataFrame], None],
        target_table: StoredTable,
    ) -> DataFrame:
        """Update `target_table` by calling `process_batch` on each batch, then return its rows."""
        stream_df = self.read(target_table.spark, data_dir, pace)
        run_batches(
            stream_df,
            pace,
            lambda batch_df, batch_id: process_batch(batch_df),
            target_table,
        )
        return target_table.read()


def run_batches(
    stream_df: DataFrame,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
    target_table: StoredTable,
) -> None:
    """Update `target_table` by calling `process_batch` with each micro-batch and its ID.

    Data materialized during a batch is released when the batch ends. On restart, Spark reruns any
    unfinished batch. If there is no input yet, an empty batch with ID -1 initializes the table.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with passing_checkpoints():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", get_checkpoint_dir(target_table))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists:
        process_with_cleanup(
            target_table.spark.createDataFrame([], stream_df.schema).coalesce(1), -1
        )


def get_checkpoint_dir(target_table: StoredTable) -> str:
    """Return the checkpoint location of the stream that writes to `target_table`."""
    return f"{target_table.path}/_progress"


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob so it can match a file; streams treat plain paths as directories."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path[:-1]) + f"[{path[-1]}]"
