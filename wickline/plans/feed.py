"""Batch jobs over the live feed's message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from wickline.operators.cleaning import complete_rows, last_per_key
from wickline.operators.lookup import lookup_join
from wickline.operators.quantiles import approx_quantiles
from wickline.session import materialize
from wickline.sources import feed
from wickline.sources.feed import DELIVERY_ORDER, READING_KEYS
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    BAR_KEYS,
    OHLCV,
    SERIES_KEYS,
    get_latest_candles,
    read_table,
)


def feed_to_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse feed messages into typed candles with start and end times, including resent candles.

    Writes `feed_bars`, and quarantines invalid deliveries in `rejected_deliveries`.
    """
    messages = read_table(spark, data_dir, "feed_messages")
    bars = feed.get_candle_points(messages).select(
        *DELIVERY_ORDER, *BAR_KEYS, "end_time", *OHLCV
    )
    stored_bars, _ = JobOutputs(spark, output_dir, "feed_to_bars").write_all(
        feed_bars=bars.distinct(),
        rejected_deliveries=feed.get_rejected_deliveries(
            messages, need_all_values=False
        ),
    )
    return stored_bars


def feed_metric_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the latest revision of every on-chain reading. Writes `feed_readings`."""
    points = feed.get_metric_points(read_table(spark, data_dir, "feed_messages"))
    latest_readings = last_per_key(points, READING_KEYS, DELIVERY_ORDER).select(
        *READING_KEYS, "end_time", "reading"
    )
    outputs = JobOutputs(spark, output_dir, "feed_metric_points")
    return outputs.write(
        "feed_readings", latest_readings, partition_by=["provider", "endpoint"]
    )


def feed_history_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile live bars with stored history over the time range the feed covers for each series.

    Writes bars that differ or are missing from either side to `feed_mismatches`.
    """
    live_bars = materialize(
        feed.deduplicate_deliveries(read_table(spark, data_dir, "feed_messages"))
    )
    live_ranges = live_bars.groupBy(*SERIES_KEYS).agg(
        F.min("start_time").alias("first_heard"),
        F.max("start_time").alias("last_heard"),
    )
    min_time, max_time = live_ranges.agg(
        F.min("first_heard"), F.max("last_heard")
    ).collect()[0]
    candles = read_table(spark, data_dir, "candles")
    candles_in_range = complete_rows(candles, OHLCV).where(
        col("start_time").between(min_time, max_time)
    )
    overlap = lookup_join(candles_in_range, live_ranges, SERIES_KEYS, "inner")
    stored_bars = get_latest_candles(
        overlap.where("start_time between first_heard and last_heard")
    )

    match_status_sql = """case
        when stored is null then 'live_only'
        when live is null then 'stored_only'
        when live = stored then 'equal'
        else 'different'
    end"""
    comparison = materialize(
        live_bars.select(*BAR_KEYS, struct(*OHLCV).alias("live"))
        .join(
            stored_bars.select(*BAR_KEYS, struct(*OHLCV).alias("stored")),
            list(BAR_KEYS),
            "full",
        )
        .withColumn("verdict", expr(match_status_sql))
    )
    outputs = JobOutputs(spark, output_dir, "feed_history_reconcile")
    outputs.write("feed_mismatches", comparison.where("verdict != 'equal'"))
    match_statuses = ("equal", "different", "live_only", "stored_only")
    counts = [
        expr(f"count_if(verdict = '{status}') as n_{status}")
        for status in match_statuses
    ]
    return comparison.groupBy(*SERIES_KEYS).agg(*counts)


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency quantiles from candle close to arrival, per provider and interval."""
    points = feed.get_candle_points(read_table(spark, data_dir, "feed_messages"))
    delay = expr("local_timestamp_ms - (start_time + period_ms) as delay")
    return (
        points.where("local_timestamp_ms is not null")
        .select(*DELIVERY_ORDER, "provider", "bar_interval", delay)
        .distinct()
        .groupBy("provider", "bar_interval")
        .agg(
            count("*").alias("n_points"),
            *approx_quantiles("delay", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
            F.max("delay").alias("max_ms"),
        )
    )
