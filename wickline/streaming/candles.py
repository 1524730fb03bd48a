"""Streaming jobs that build closed bars and their derived tables from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.times import HOUR, interval_length_ms, period_start
from wickline.operators.candles import resample
from wickline.operators.cleaning import keep_first_per_key
from wickline.session import run_concurrently, materialize
from wickline.sources import feed
from wickline.sources.feature_table import FeatureTable
from wickline.sources.feed import DELIVERY_ORDER
from wickline.sources.store import JobOutputs, partition_by_period, choose_period
from wickline.sources.tables import (
    BAR_KEYS,
    OHLCV,
    SERIES_KEYS,
    get_latest_candles,
    read_time_series,
    table_path,
)
from wickline.streaming.runner import Pace, StreamSource

FEED_STREAM = StreamSource("feed_messages", feed.MESSAGE_SCHEMA)


def stream_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep each closed candle's first delivery, dropping duplicates replayed after reconnects.

    Appends to `live_bars`, and quarantines invalid deliveries in `rejected_live_deliveries`.
    """
    outputs = JobOutputs(spark, output_dir, "stream_bars")
    period_ms = FEED_STREAM.period(spark, data_dir)
    bars = outputs.table("live_bars", partition_by_period(period_ms))
    rejected = outputs.table(
        "rejected_live_deliveries", partition_by_period(period_ms, "local_timestamp_ms")
    )

    def merge_bars(messages: DataFrame) -> None:
        bars.merge_first(
            materialize(feed.deduplicate_deliveries(messages)), BAR_KEYS, DELIVERY_ORDER
        )

    def write_rejected(messages: DataFrame) -> None:
        invalid_deliveries = materialize(
            feed.get_rejected_deliveries(messages, need_all_values=True)
        )
        rejected.insert_new(invalid_deliveries, DELIVERY_ORDER)

    def process_batch(messages: DataFrame) -> None:
        run_concurrently(
            spark, lambda step: step(messages), [merge_bars, write_rejected]
        )

    return FEED_STREAM.follow(data_dir, pace, process_batch, bars).drop("point_no")


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the 47 features of the live bars in `live_features`.

    The stored bars provide the warm-up history, so it survives a restart. A late bar causes the
    features of subsequent bars to be recomputed.
    """
    outputs = JobOutputs(spark, output_dir, "stream_indicators")
    period_ms = FEED_STREAM.period(spark, data_dir)
    bars = outputs.table("live_features_bars", partition_by_period(period_ms))
    features = FeatureTable(outputs, "live_features", period_ms, order=["start_time"])

    def process_batch(messages: DataFrame) -> None:
        new_bars = materialize(feed.deduplicate_deliveries(messages))
        bars.merge_first(new_bars, BAR_KEYS, DELIVERY_ORDER)
        features.refresh(
            materialize(bars.matching(new_bars, BAR_KEYS).select(*BAR_KEYS, *OHLCV))
        )

    return FEED_STREAM.follow(data_dir, pace, process_batch, features.stored)


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Resample the feed's minute candles to `hourly_bars`. An hour with no gaps is `complete`."""
    outputs = JobOutputs(spark, output_dir, "stream_hourly_bars")
    hour_keys = [*SERIES_KEYS, "hour_start"]
    period_ms = FEED_STREAM.period(spark, data_dir)
    minute_bars = outputs.table(
        "hourly_bars_minutes", partition_by_period(period_ms, "hour_start")
    )
    hourly_bars = outputs.table(
        "hourly_bars", partition_by_period(period_ms, "hour_start")
    )

    def process_batch(messages: DataFrame) -> None:
        new_bars = feed.deduplicate_deliveries(messages).where(
            interval_length_ms("bar_interval") < HOUR
        )
        new_bars = materialize(
            new_bars.withColumn("hour_start", period_start("start_time", "1h"))
        )
        minute_bars.merge_first(new_bars, BAR_KEYS, DELIVERY_ORDER)
        updates = resample(minute_bars.matching(new_bars, hour_keys), hour_keys, ["1h"])
        is_complete = (
            col("n_bars") * interval_length_ms("bar_interval") == HOUR
        ).alias("complete")
        hourly_bars.upsert(
            updates.select(*hour_keys, *OHLCV, "n_bars", is_complete), hour_keys
        )

    return FEED_STREAM.follow(data_dir, pace, process_batch, hourly_bars)


def stream_candle_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert feed candles into `live_history`, which is initialized from the raw candles.

    Keeps the latest complete delivery of each bar. Deliveries take precedence over fetched history.
    """
    outputs = JobOutputs(spark, output_dir, "stream_candle_upsert")
    period_ms = choose_period(spark, table_path(data_dir, "candles"))
    table = outputs.table("live_history", partition_by_period(period_ms))
    if not table.exists:
        history = get_latest_candles(read_time_series(spark, data_dir, "candles"))
        null_delivery_columns = ("bigint(null) as message_id", "int(null) as point_no")
        table.replace(history.selectExpr(*BAR_KEYS, *null_delivery_columns, *OHLCV))

    def process_batch(messages: DataFrame) -> None:
        table.merge_latest(
            feed.get_complete_candle_points(messages), BAR_KEYS, DELIVERY_ORDER
        )

    origin = "if(message_id is null, 'history', 'feed') as origin"
    return FEED_STREAM.follow(data_dir, pace, process_batch, table).selectExpr(
        *BAR_KEYS, origin, *OHLCV
    )


def stream_bars_with_inflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join live candles with the previous hour's exchange inflow in `bars_with_inflow`.

    Inflow arrives with long delays, so a bar is written immediately and updated later.
    """
    outputs = JobOutputs(spark, output_dir, "stream_bars_with_inflow")
    join_keys = ["symbol", "inflow_time"]
    period_ms = FEED_STREAM.period(spark, data_dir)
    bars, inflows, joined = (
        outputs.table(
            f"bars_with_inflow{suffix}", partition_by_period(period_ms, "inflow_time")
        )
        for suffix in ("_bars", "_readings", "")
    )

    def process_batch(messages: DataFrame) -> None:
        new_bars = materialize(_extract_closes(messages))
        new_inflows = materialize(_extract_inflows(messages))
        bars.merge_first(new_bars, BAR_KEYS, DELIVERY_ORDER)
        inflows.merge_first(new_inflows, join_keys, DELIVERY_ORDER)
        affected_keys = new_bars.select(*join_keys).union(
            new_inflows.select(*join_keys)
        )
        updates = bars.matching(affected_keys, join_keys).join(
            inflows.matching(affected_keys, join_keys), join_keys, "left"
        )
        joined.upsert(
            updates.select(*BAR_KEYS, "close", "inflow_time", "inflow"), BAR_KEYS
        )

    return FEED_STREAM.follow(data_dir, pace, process_batch, joined)


def _extract_closes(messages: DataFrame) -> DataFrame:
    previous_hour = (period_start("start_time", "1h") - HOUR).alias("inflow_time")
    return feed.deduplicate_deliveries(messages).select(
        *BAR_KEYS, *DELIVERY_ORDER, "close", previous_hour
    )


def _extract_inflows(messages: DataFrame) -> DataFrame:
    readings = (
        feed.get_metric_points(messages)
        .where(feed.HOURLY_INFLOW_FILTER)
        .selectExpr(
            "symbol", "start_time as inflow_time", *DELIVERY_ORDER, "reading as inflow"
        )
    )
    return keep_first_per_key(readings, ["symbol", "inflow_time"], DELIVERY_ORDER)
