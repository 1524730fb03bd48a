"""Aggregate candles, inflow and sentiment into one final row per hour, using event-time windows.

Each point or post is buffered in the window for its hour. The watermark, however, tracks arrival
time, so an hour closes at its deadline. The slower of the two streams determines the watermark,
but only until it lags the other by the configured idle timeout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    nvl,
    struct,
    timestamp_millis,
    when,
    window,
)

from wickline.functions.times import HOUR, MINUTE, epoch_ms, period_start
from wickline.functions.values import all_present
from wickline.operators.candles import resample
from wickline.operators.sentiment import CLASSES, SYMBOL_HOUR, hourly_sentiment
from wickline.session import materialize, passing_checkpoints
from wickline.sources import feed
from wickline.sources.feed import DELIVERY_ORDER
from wickline.sources.files import HadoopDirectory
from wickline.sources.store import JobOutputs, partition_by_period
from wickline.sources.tables import BAR_KEYS, OHLCV, SERIES_KEYS
from wickline.streaming.candles import FEED_STREAM
from wickline.streaming.event_time import AppendOnlyTable, watermark_delay_ms
from wickline.streaming.runner import Pace
from wickline.streaming.sentiment import POSTS

# Points and posts are deduplicated on `_DEDUP_KEYS`, keeping the first row by `_VALUE_COLUMNS`.
_POST_COLUMNS = (
    "post_id",
    "channel",
    "posted_at",
    "collected_at",
    "action_score",
    "sentiment_class",
)
_DEDUP_KEYS = ("kind", "hour_start", *BAR_KEYS, *_POST_COLUMNS)
_VALUE_COLUMNS = (*DELIVERY_ORDER, *OHLCV, "reading")

_MAX_EVENT_TIME_MS = epoch_ms("9000-01-01")


@passing_checkpoints()
def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    deadline_minutes: int = 120,
    disorder_minutes: int = 0,
    input_ends: bool = False,
    idle_minutes: int = 0,
) -> DataFrame:
    """Aggregate on-time candles, inflow and posts into one row per series and hour.

    A record is on time if it arrives between the start of its hour and `deadline_minutes` later.
    Each hour is appended once to `closed_hours` and then evicted from state. All other records are
    quarantined in `untimely_inputs`. Files may arrive up to `disorder_minutes` out of order, which
    delays every hour by the same amount.

    The result includes the hours that are still open. Pass `input_ends` to close those too when no
    more input is expected; anything arriving afterwards is quarantined. A run without `output_dir`
    cannot be resumed, so it always treats its input as ended.

    By default an idle source keeps all hours open. With `idle_minutes` it delays an hour by at most
    that long, and records it later delivers for a closed hour are quarantined. This setting can be
    changed at any restart. Leave it disabled while reading a backlog a few files at a time, since
    one source may then be far ahead of the other.
    """
    if idle_minutes < 0:
        raise ValueError(f"idle_minutes may not be negative: {idle_minutes}")
    outputs = JobOutputs(spark, output_dir, "stream_closed_hours")
    partitioning = partition_by_period(
        FEED_STREAM.period(spark, data_dir), "hour_start"
    )
    lateness_settings = {
        "deadline_minutes": deadline_minutes,
        "disorder_minutes": disorder_minutes,
    }
    closed_hours = AppendOnlyTable(
        outputs.table("closed_hours", partitioning), **lateness_settings
    )
    quarantine = outputs.table("untimely_inputs", partitioning)
    end_of_input = _EndOfInput(spark, closed_hours.table.path)

    sources = _normalize_points(
        FEED_STREAM.read(spark, data_dir, pace)
    ), _normalize_posts(POSTS.read(spark, data_dir, pace))
    validated = [_add_rejection_reason(df, deadline_minutes * MINUTE) for df in sources]
    delay_ms = watermark_delay_ms(
        max(deadline_minutes - HOUR // MINUTE, 0) + disorder_minutes
    )
    heartbeats = [
        end_of_input.ticks.union(_build_idle_heartbeats(other, idle_minutes * MINUTE))
        for other in reversed(validated)
    ]
    deduplicated = (
        _union_by_name(
            *(
                _watermark_on_time_rows(df, heartbeat_df, delay_ms)
                for df, heartbeat_df in zip(validated, heartbeats)
            )
        )
        .groupBy(window("event_time", "1 hour"), *_DEDUP_KEYS)
        .agg(F.min(struct(*_VALUE_COLUMNS)).alias("first"))
        .select(*_DEDUP_KEYS, "first.*", lit(True).alias("is_closed"))
    )

    def process_batch(batch: DataFrame, watermark: int) -> DataFrame:
        reason = nvl(
            "reason", when(col("hour_start") + HOUR <= watermark, "after_close")
        )
        closed_or_rejected = batch.withColumn("reason", reason).where(
            "is_closed or reason is not null"
        )
        df = _rebind_to_session(spark, materialize(closed_or_rejected))
        rejected = df.where("is_closed is null").drop("is_closed").distinct()
        quarantine.insert_new(rejected, [*_DEDUP_KEYS, *DELIVERY_ORDER])
        return _aggregate_hours(df.where("is_closed"))

    combined_stream = _union_by_name(*validated, deduplicated)
    closed_hours.run(combined_stream, pace, process_batch)
    if (input_ends or not output_dir) and not pace.interval:
        end_of_input.announce()
        closed_hours.run(combined_stream, pace, process_batch)
    elif (state := closed_hours.state()) is not None:
        open_hours = _aggregate_hours(materialize(state.select("key.*", "value.min.*")))
        return closed_hours.table.read().union(outputs.write("open_hours", open_hours))
    return closed_hours.table.read()


class _EndOfInput:
    """A control stream whose single sentinel row advances both watermarks past all hours."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._folder = HadoopDirectory(spark, f"{table_path}/end_of_input")
        self._create("_started")
        df = spark.readStream.option("pathGlobFilter", "ended").text(
            f"{table_path}/end_of_input"
        )
        self.ticks = df.selectExpr("timestamp_millis(bigint(value)) as event_time")

    def announce(self) -> None:
        self._create("ended")

    def _create(self, name: str) -> None:
        if not self._folder.has(name):
            self._folder.create(name, str(_MAX_EVENT_TIME_MS))


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the caller's session. A union uses the session of its left side.

    A stateful stream's own session has adaptive query execution disabled. Writes are not rebalanced
    there, so every task would write a small file for every partition.
    """
    return spark.createDataFrame([], batch.schema).limit(0).union(batch)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _normalize_points(messages: DataFrame) -> DataFrame:
    points = feed.explode_points(messages)
    is_bar = expr(f"endpoint = 'candle' and period_ms <= {HOUR}")
    has_ohlcv, has_reading = (
        all_present(points.select(*columns).schema) for columns in (OHLCV, ["reading"])
    )
    return points.where(is_bar | expr(feed.HOURLY_INFLOW_FILTER)).select(
        when(is_bar, "bar").otherwise("inflow").alias("kind"),
        *BAR_KEYS,
        *_VALUE_COLUMNS,
        col("local_timestamp_ms").alias("arrived"),
        when(is_bar, has_ohlcv).otherwise(has_reading).alias("is_usable"),
    )


def _normalize_posts(posts: DataFrame) -> DataFrame:
    def to_epoch_ms(column: str) -> Column:
        return expr(
            f"1000 * cast({column} - timestamp_ntz '1970-01-01' as decimal(20, 6))"
        )

    return posts.select(
        lit("post").alias("kind"),
        "symbol",
        *_POST_COLUMNS,
        floor(to_epoch_ms("posted_at")).cast("long").alias("start_time"),
        to_epoch_ms("collected_at").alias("arrived"),
        isnotnull("symbol").alias("is_usable"),
    )


def _add_rejection_reason(df: DataFrame, deadline_ms: int) -> DataFrame:
    """Add `hour_start` and a rejection `reason`, which is null for valid, on-time rows."""
    reason = f"""case
        when hour_start is null or arrived is null then 'no_time'
        when arrived < hour_start then 'early'
        when arrived > hour_start + {deadline_ms} then 'late'
        when not is_usable then 'unusable'
    end"""
    with_hour = df.withColumn("hour_start", period_start("start_time", "1h"))
    validated = with_hour.withColumns(
        {"reason": expr(reason), "arrived": expr("bigint(arrived)")}
    )
    return validated.drop("is_usable")


def _build_idle_heartbeats(df: DataFrame, idle_ms: int) -> DataFrame:
    """Return heartbeats that lag a source's on-time arrivals by `idle_ms`, or none if it is 0.

    The source stays in the query plan either way, because a restart requires the same sources.
    `limit(0)` avoids reading the stream, whereas an always-false filter would still read it.
    """
    on_time = df.where("reason is null") if idle_ms else df.limit(0)
    return on_time.select(
        timestamp_millis(col("arrived") - idle_ms).alias("event_time")
    )


def _watermark_on_time_rows(
    df: DataFrame, heartbeats: DataFrame, delay_ms: int
) -> DataFrame:
    """Return the accepted rows with their hour as `event_time`, watermarked by arrival time.

    Each row is exploded into two before the watermark, one for its hour start and one for its
    arrival time, and only the first is kept afterwards. `heartbeats` only advance the watermark.
    """
    event_times = array(timestamp_millis("hour_start"), timestamp_millis("arrived"))
    # A filter on `reason` would recompute the row's timestamps for each of its comparisons.
    exploded = df.withColumn("event_time", explode(when(isnull("reason"), event_times)))
    watermarked = _union_by_name(exploded, heartbeats).withWatermark(
        "event_time", f"{delay_ms} milliseconds"
    )
    # The state schema must not change, so keep all columns nullable whichever source has rows.
    is_hour_start = expr("unix_millis(event_time) <=> hour_start")
    nullable_columns = {name: when(is_hour_start, col(name)) for name in df.columns}
    return watermarked.where(is_hour_start).withColumns(nullable_columns)


def _aggregate_hours(inputs: DataFrame) -> DataFrame:
    """Aggregate the deduplicated points and posts of whole hours to one row per series and hour."""
    bars = resample(inputs.where("kind = 'bar'"), [*SERIES_KEYS, "hour_start"], ["1h"])
    inflows = inputs.where("kind = 'inflow' and start_time = hour_start")
    count_columns = [f"n_{name}" for name in CLASSES]
    return (
        bars.join(
            inflows.selectExpr(*SYMBOL_HOUR, "reading as inflow"),
            list(SYMBOL_HOUR),
            "left",
        )
        .join(
            hourly_sentiment(inputs.where("kind = 'post'")), list(SYMBOL_HOUR), "left"
        )
        .fillna(0, ["n_posts", *count_columns])
        .select(
            *SERIES_KEYS,
            "hour_start",
            *OHLCV,
            "n_bars",
            "inflow",
            "n_posts",
            "mean_score",
            *count_columns,
        )
    )
