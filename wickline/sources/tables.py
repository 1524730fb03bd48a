"""Key columns and readers for the raw tables, and filters that select their valid bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.times import HOUR
from wickline.operators.asof import flag_coverage
from wickline.operators.cleaning import (
    complete_rows,
    drop_earlier_copies,
    require_columns,
)
from wickline.operators.timeline import Timeline
from wickline.session import apply_sql_defaults
from wickline.sources.files import HadoopDirectory

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")

SYMBOL_KEYS = ("symbol",)
RUN_KEYS = ("run_id",)
SERIES_KEYS = ("provider", "symbol", "bar_interval")
BAR_KEYS = (*SERIES_KEYS, "start_time")
CANDLE_ID_COLUMNS = ("row_id", *BAR_KEYS)
METRIC_ID_COLUMNS = ("row_id", "symbol", "start_time")
FORECAST_ID_COLUMNS = ("row_id", "run_id", "start_time")

# Sort order for deduplicating bars: the last row is the current version.
FETCH_ORDER = ("fetched_at", "row_id")

_ROW_GROUP_MEGABYTES = 128


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which is either a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without transforming it."""
    return apply_sql_defaults(spark).read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table for compute-heavy processing.

    One task reads a whole row group, so a small single-file table is repartitioned across cores.
    """
    df = read_table(spark, data_dir, name)
    location = HadoopDirectory(spark, table_path(data_dir, name))
    size_mb = location.size() >> 20 if location.exists() and location.is_file() else 0
    n_partitions = min(size_mb, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions) if 1 < size_mb <= _ROW_GROUP_MEGABYTES else df


def read_time_series(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table and validate that it has a `start_time` column."""
    return require_columns(
        read_table(spark, data_dir, name), "start_time", what=f"Table {name}"
    )


def filter_complete_candles(candles: DataFrame) -> DataFrame:
    """Return the candles that have all five OHLCV values, including duplicates."""
    return complete_rows(candles, OHLCV).select(*CANDLE_ID_COLUMNS, *OHLCV)


def load_candle_bars(
    spark: SparkSession, data_dir: str, row_weight: int = 1
) -> tuple[DataFrame, Timeline]:
    """Load the complete candles and their timeline."""
    candles = read_time_series(spark, data_dir, "candles")
    return filter_complete_candles(candles), Timeline.of(
        candles, SERIES_KEYS, row_weight=row_weight
    )


def filter_priced_forecasts(runs: DataFrame, keep_symbol: bool = False) -> DataFrame:
    """Return the delivered forecasts that have a close price, including duplicates."""
    priced = complete_rows(runs, ["close"])
    return priced if keep_symbol else priced.drop("symbol")


def load_run_bars(
    spark: SparkSession, data_dir: str, keep_symbol: bool = False
) -> tuple[DataFrame, Timeline]:
    """Load the forecasts selected by `filter_priced_forecasts` and their timeline."""
    runs = read_time_series(spark, data_dir, "forecast_runs")
    return filter_priced_forecasts(runs, keep_symbol), Timeline.of(runs, RUN_KEYS)


def with_open_interest_flag(bars: DataFrame, data_dir: str) -> DataFrame:
    """Add `oi_available`: 1 if the symbol has complete open interest within an hour of the bar."""
    readings = read_time_series(bars.sparkSession, data_dir, "open_interest")
    complete_readings = complete_rows(readings, blank_is_missing=True)
    return flag_coverage(bars, complete_readings, SYMBOL_KEYS, HOUR, "oi_available")


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the most recently fetched row for each bar."""
    return drop_earlier_copies(candles, BAR_KEYS, FETCH_ORDER)
