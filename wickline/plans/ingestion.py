"""Ingestion jobs: range scans, source snapshots and parsing of raw API responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from wickline.functions.times import DatetimeLike
from wickline.session import passing_checkpoints
from wickline.sources import responses
from wickline.sources.responses import REQUEST
from wickline.sources.scans import AS_OF, METRICS, SOURCES, read_candles, read_metrics
from wickline.sources.snapshots import load_snapshots
from wickline.sources.store import JobOutputs
from wickline.sources.tables import BAR_KEYS, CANDLE_ID_COLUMNS, OHLCV, read_table


def scan_candles(
    spark: SparkSession,
    data_dir: str,
    venue: str = "arvo",
    market: str = "linear",
    symbol: str = "ZORVUSD",
    interval: str = "1h",
    start: DatetimeLike = "2024-10-01",
    end: DatetimeLike = "2024-12-31",
) -> DataFrame:
    """Read the raw candles of one series from `start` (inclusive) to `end` (exclusive)."""
    candles = read_candles(spark, data_dir, venue, market, symbol, interval, start, end)
    return candles.select(*CANDLE_ID_COLUMNS, *OHLCV)


def scan_metric_range(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = tuple(METRICS),
    start: DatetimeLike = "2024-12-25",
    end: DatetimeLike = AS_OF,
) -> DataFrame:
    """Read provider metrics for all symbols over a time range into a single DataFrame."""
    return read_metrics(spark, data_dir, metrics, start, end)


def source_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: DatetimeLike = AS_OF,
    refresh: bool = False,
) -> DataFrame:
    """Snapshot the five sources if needed, and return their row count and time range per symbol."""
    outputs = JobOutputs(spark, output_dir, "source_snapshots")
    snapshots = load_snapshots(spark, data_dir, outputs, as_of, refresh)
    source_dfs = [
        snapshot.scan().select(lit(name).alias("source"), "symbol", "start_time")
        for name, snapshot in snapshots.items()
    ]
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("source", "symbol")
        .agg(
            count("*").alias("n_rows"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
    )


def scan_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "perp",
    start: DatetimeLike = "2024-12-01",
    end: DatetimeLike = "2024-12-31",
    provider: str = "arvo-linear",
    interval: str = "1h",
    symbol: str | None = None,
    as_of: DatetimeLike = AS_OF,
) -> DataFrame:
    """Read a time range from one source's snapshot, skipping files outside that range.

    Builds the snapshots under `output_dir` first if needed. `provider` and `interval` filter the
    two candle sources, and `symbol` filters any source. An empty string disables a filter.
    """
    if source not in SOURCES:
        raise ValueError(f"Unknown source {source!r}; choose from {list(SOURCES)}")
    outputs = JobOutputs(spark, output_dir, "source_snapshots")
    snapshot = load_snapshots(spark, data_dir, outputs, as_of)[source]
    filters = {"symbol": symbol}
    if SOURCES[source].table == "candles":
        filters |= {"provider": provider, "bar_interval": interval}
    return snapshot.scan(
        start, end, **{name: value for name, value in filters.items() if value}
    )


@passing_checkpoints()
def ingest_candle_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw candle responses into typed candles, keeping duplicates.

    Writes `response_candles`. Invalid input goes to `rejected_responses` and `rejected_records`.
    """
    raw_responses = read_table(spark, data_dir, "api_responses").where(
        "endpoint = 'candle'"
    )
    parsed = responses.parse_once(raw_responses)
    records = responses.records_of(parsed)
    candles = responses.with_candle_values(records.where("start_time is not null"))
    stored_candles, *_ = JobOutputs(
        spark, output_dir, "ingest_candle_responses"
    ).write_all(
        response_candles=candles.select("response_id", "record_no", *BAR_KEYS, *OHLCV),
        rejected_responses=responses.unusable_responses(parsed),
        rejected_records=responses.rejected_records(records),
    )
    return stored_candles


@passing_checkpoints()
def ingest_metric_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten on-chain and derivatives responses of any schema into one row per field.

    New fields need no code change. Writes `metric_values`, partitioned by provider and endpoint.
    Invalid input goes to `rejected_metric_responses` and `rejected_metric_records`.
    """
    outputs = JobOutputs(spark, output_dir, "ingest_metric_responses")
    raw_responses = read_table(spark, data_dir, "api_responses").where(
        "endpoint != 'candle'"
    )
    parsed = responses.parse_once(raw_responses)
    records = responses.records_of(parsed)
    outputs.write_all(
        rejected_metric_responses=responses.unusable_responses(parsed),
        rejected_metric_records=responses.rejected_records(records),
    )
    valid_records = records.where("start_time is not null").select(
        "response_id",
        "record_no",
        "provider",
        "endpoint",
        "symbol",
        "start_time",
        "record",
    )
    partition_columns = ["provider", "endpoint"]
    metric_values = outputs.write(
        "metric_values",
        responses.flatten_records(valid_records),
        partition_by=partition_columns,
    )
    # An empty partition value is read back as null.
    return metric_values.fillna("", partition_columns)


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw responses and their records by provider, endpoint and outcome."""
    return (
        responses.parse_responses(read_table(spark, data_dir, "api_responses"))
        .groupBy("provider", "endpoint", "outcome")
        .agg(
            count("*").alias("responses"),
            expr("nvl(sum(array_size(records)), 0) as records"),
        )
    )


def failed_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the requests that got no usable response on any attempt. Writes `failed_requests`."""
    failed = (
        responses.parse_responses(read_table(spark, data_dir, "api_responses"))
        .selectExpr(
            *REQUEST,
            "records is not null as usable",
            "struct(fetched_at, response_id, http_status) as attempt",
        )
        .groupBy(*REQUEST)
        .agg(
            bool_or("usable").alias("answered"),
            count("*").alias("attempts"),
            F.max("attempt").alias("latest"),
        )
        .where("not answered")
        .selectExpr(
            *REQUEST,
            "attempts",
            "latest.response_id as last_response_id",
            "latest.http_status as last_status",
        )
    )
    return JobOutputs(spark, output_dir, "failed_requests").write(
        "failed_requests", failed
    )
