"""Spark session setup, library settings and the shared directory for intermediate data."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.sources.files import HadoopDirectory

SHARED_DIR_KEY = "spark.checkpoint.dir"
BLOCK_ROWS_KEY = "spark.wickline.blockRows"
PERIOD_HOURS_KEY = "spark.wickline.periodHours"
BROADCAST_ROWS_KEY = "spark.wickline.broadcastRows"

_DEFAULTS = {
    BLOCK_ROWS_KEY: 100_000,
    PERIOD_HOURS_KEY: 30 * 24,
    BROADCAST_ROWS_KEY: 500_000,
}

_SQL_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, so whole-stage codegen for a wide
    # projection would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_temporary_checkpoints: ContextVar[list[HadoopDirectory] | None] = ContextVar(
    "passing_checkpoints", default=None
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run on any caller-provided session."""
    builder = SparkSession.builder.appName("wickline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A feature table alone generates more classes than Spark caches by default.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the jobs rely on, without overriding any that are already set."""
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    value = int(spark.conf.get(name, str(_DEFAULTS[name])))
    if value < 1:
        raise ValueError(f"{name} must be positive, not {value}")
    return value


def choose_task_count(
    spark: SparkSession, n_rows: int, blocks_per_task: int = 2
) -> int:
    """Return the number of tasks needed to sort `n_rows` rows in memory.

    Uses a single task if the rows fit, otherwise at least one per core.
    """
    min_tasks = math.ceil(
        n_rows / (blocks_per_task * get_setting(spark, BLOCK_ROWS_KEY))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a local session may leave it unset, in which case a temporary directory is created and
    deleted when the Python process exits.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"Set {SHARED_DIR_KEY} to a folder that all executors share")
    shared_dir = tempfile.mkdtemp(prefix="wickline-")
    atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(shared_dir)
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/wickline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    checkpointed = df.checkpoint()
    if (checkpoint_dirs := _temporary_checkpoints.get()) is not None:
        path = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        checkpoint_dirs.append(HadoopDirectory(df.sparkSession, path))
    return checkpointed


@contextmanager
def passing_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints `materialize` wrote in the block or decorated function.

    Spark only cleans up checkpoints after garbage collection, and only if the session enables it.
    Any DataFrame used afterwards must be read from stored tables.
    """
    checkpoint_dirs: list[HadoopDirectory] = []
    token = _temporary_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for directory in checkpoint_dirs:
            directory.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as a model's parameters."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
