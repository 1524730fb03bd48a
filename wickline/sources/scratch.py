"""Temporary storage in the shared directory for a computation's intermediate tables."""

from __future__ import annotations

import itertools
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.session import make_unique_path
from wickline.sources.files import HadoopDirectory

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


class ScratchDirectory:
    """Context manager for a temporary directory of intermediate tables, deleted on exit.

    Unlike a checkpoint, a scratch table is compressed, supports column pruning and gives the
    optimizer size statistics. Any result needed after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._path = make_unique_path(spark, name)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        HadoopDirectory(self._spark, self._path).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so it is computed once and survives executor loss."""
        path = f"{self._path}/{next(self._numbers)}"
        with _enable_shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session already configures it.

    Shuffle files are unused once the table is written, but would remain until garbage collection.
    """
    with _writers_lock:
        owns_setting = (
            spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if owns_setting:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
