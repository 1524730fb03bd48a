"""Continuous streams over the live candle feed, with state bounded by a watermark.

A candle is on time if it is complete and arrives within the allowed lateness after its bar ends.
The watermark lags the latest on-time arrival by that lateness plus the tolerance for out-of-order
files. Once it passes a bar's end time, no more on-time deliveries are expected for that bar or any
earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nvl, timestamp_millis, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wickline.functions.times import MINUTE, SECOND
from wickline.functions.values import all_present
from wickline.operators.indicators import add_indicators, lookback
from wickline.operators.timeline import Timeline
from wickline.session import materialize, passing_checkpoints
from wickline.sources import feed
from wickline.sources.feature_table import CANDLE_FEATURES
from wickline.sources.feed import DELIVERY_ORDER
from wickline.sources.store import JobOutputs, partition_by_period, anti_join_on_keys
from wickline.sources.tables import BAR_KEYS, OHLCV, SERIES_KEYS
from wickline.streaming.candles import FEED_STREAM
from wickline.streaming.event_time import AppendOnlyTable, watermark_delay_ms
from wickline.streaming.runner import Pace

WARM_UP_BARS = lookback(CANDLE_FEATURES)
LEDGER_FEATURES = (
    *("close_pct_change", "close_rsi_24h", "close_bb_width_96h", "atr_24h"),
    *("volume_zscore_24h", "synthetic_funding_ma", "illiquidity_zscore"),
)

_DEDUP_ORDER = ("start_time", "arrived", *DELIVERY_ORDER)
# Columns stored for each bar buffered in a series' state.
_BUFFER_COLUMN_TYPES = {
    **dict.fromkeys(["start_time", "finish", "arrived", "message_id"], "long"),
    "point_no": "int",
    **dict.fromkeys(OHLCV, "double"),
}
_STATE_SCHEMA = ", ".join(
    [
        "n_published int",
        *(
            f"{name} array<{sql_type}>"
            for name, sql_type in _BUFFER_COLUMN_TYPES.items()
        ),
    ]
)
_OUTPUT_SCHEMA = ", ".join(
    map(
        " ".join,
        (
            _BUFFER_COLUMN_TYPES | dict.fromkeys([*SERIES_KEYS, "outcome"], "string")
        ).items(),
    )
)
_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "double": np.float64}
_BAR_DTYPE = np.dtype(
    [(name, _NUMPY_TYPES[sql_type]) for name, sql_type in _BUFFER_COLUMN_TYPES.items()]
)


@passing_checkpoints()
def stream_delivery_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    lateness_minutes: int = 60,
    disorder_minutes: int = 0,
) -> DataFrame:
    """Classify every delivered candle and publish each accepted bar's 47 features exactly once.

    A delivery is `incomplete`, `mistimed` (no arrival timestamp, or one before its bar ends),
    `late`, a `replay` of an accepted bar, or otherwise `accepted`. Each series buffers bars in
    state until no earlier bar can arrive, then retains only the last 167 as feature lookback.

    Appends accepted bars to `published_bars` and all other deliveries to `unpublished_deliveries`.
    Bars still pending when the input ends are included in the result with provisional features,
    and are listed in `waiting_bars` until a later run publishes them.
    """
    outputs = JobOutputs(spark, output_dir, "stream_delivery_ledger")
    partitioning = partition_by_period(FEED_STREAM.period(spark, data_dir))
    watermark_options = {
        "lateness_minutes": lateness_minutes,
        "disorder_minutes": disorder_minutes,
    }
    sink = AppendOnlyTable(
        outputs.table("published_bars", partitioning), **watermark_options
    )
    rejected_table = outputs.table("unpublished_deliveries", partitioning)

    points = _classify_deliveries(
        FEED_STREAM.read(spark, data_dir, pace), lateness_minutes
    )
    delay_ms = watermark_delay_ms(lateness_minutes + disorder_minutes)
    deduplicated = _watermark_on_time_points(
        points, delay_ms
    ).dropDuplicatesWithinWatermark(list(DELIVERY_ORDER))
    finalized = deduplicated.groupBy(*SERIES_KEYS).applyInPandasWithState(
        partial(settle, delay_ms),
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def transform_batch(batch_df: DataFrame, watermark_ms: int) -> DataFrame:
        resolved = _resolve_outcomes(batch_df, watermark_ms)
        is_bar = col("outcome").isin("accepted", "warm_up")
        rejected_table.insert_new(resolved.where(~is_bar).distinct(), DELIVERY_ORDER)
        return _add_candle_features(resolved.where(is_bar))

    sink.run(points.unionByName(finalized), pace, transform_batch)
    accepted = sink.table.read()
    if (state := sink.state()) is not None:
        pending = _add_candle_features(materialize(_get_pending_bars(state)))
        accepted = accepted.unionByName(outputs.write("waiting_bars", pending))
    # A duplicate message behind the watermark is marked late even if the original was accepted.
    rejected = anti_join_on_keys(rejected_table.read(), accepted, DELIVERY_ORDER)
    ledger = accepted.unionByName(rejected, allowMissingColumns=True)
    return ledger.select(
        *DELIVERY_ORDER, *BAR_KEYS, "close", "outcome", *LEDGER_FEATURES
    )


def stream_timely_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    lateness_minutes: int = 60,
    disorder_minutes: int = 0,
) -> DataFrame:
    """Emit on-time candles immediately, dropping duplicates but keeping revisions.

    Appends to `timely_bars` and writes incomplete, mistimed and late deliveries to
    `untimely_deliveries`. A bar is evicted from state once no duplicate of it can be on time.
    Uses no Python UDFs.
    """
    outputs = JobOutputs(spark, output_dir, "stream_timely_bars")
    partitioning = partition_by_period(FEED_STREAM.period(spark, data_dir))
    watermark_options = {
        "lateness_minutes": lateness_minutes,
        "disorder_minutes": disorder_minutes,
    }
    sink = AppendOnlyTable(
        outputs.table("timely_bars", partitioning), **watermark_options
    )
    rejected_table = outputs.table("untimely_deliveries", partitioning)

    def transform_batch(batch_df: DataFrame, watermark_ms: int) -> DataFrame:
        resolved = _resolve_outcomes(batch_df, watermark_ms)
        rejected_table.insert_new(
            resolved.where("outcome != 'accepted'").distinct(), DELIVERY_ORDER
        )
        return resolved.where("outcome = 'accepted'").select(*BAR_KEYS, *OHLCV)

    points = _classify_deliveries(
        FEED_STREAM.read(spark, data_dir, pace), lateness_minutes
    )
    delay_ms = watermark_delay_ms(lateness_minutes + disorder_minutes)
    deduplicated = _watermark_on_time_points(
        points, delay_ms
    ).dropDuplicatesWithinWatermark([*BAR_KEYS, *OHLCV])
    accepted = deduplicated.withColumn("outcome", lit("accepted")).select(
        *points.columns
    )
    sink.run(points.union(accepted), pace, transform_batch)
    return sink.table.read()


def settle(
    delay_ms: int, series: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Buffer a series' on-time deliveries in state and emit those whose outcome is final.

    Accepted bars are emitted with the preceding published bars, labelled `warm_up`, so that native
    Spark window functions can compute their features. Replays are emitted as each input chunk is
    processed. The series' own arrival times give a lower bound on the watermark after this batch,
    which keeps the state small even for very large batches.
    """

    def emit_with_outcome(records: np.ndarray, outcome: str) -> Iterator[pd.DataFrame]:
        if len(records):
            yield pd.DataFrame(records).assign(
                **dict(zip(SERIES_KEYS, series)), outcome=outcome
            )

    n_published, *columns = (
        state.get if state.exists else (0, *([] for _ in _BUFFER_COLUMN_TYPES))
    )
    history, pending = np.split(
        np.rec.fromarrays(columns, dtype=_BAR_DTYPE), [n_published]
    )
    for chunk in (chunk for chunk in deliveries if len(chunk)):
        points = np.rec.fromarrays(
            [chunk[name] for name in _BUFFER_COLUMN_TYPES], dtype=_BAR_DTYPE
        )
        if n_published:
            is_in_published_range = points["start_time"] <= history["start_time"][-1]
            is_duplicate = np.isin(points["start_time"], history["start_time"])
            yield from emit_with_outcome(points[is_duplicate], "replay")
            yield from emit_with_outcome(
                points[is_in_published_range & ~is_duplicate], "late"
            )
            points = points[~is_in_published_range]
        candidates = np.concatenate([pending, points])
        candidates = candidates[
            np.lexsort([candidates[name] for name in reversed(_DEDUP_ORDER)])
        ]
        first_indices = np.unique(candidates["start_time"], return_index=True)[1]
        pending = candidates[first_indices]
        yield from emit_with_outcome(np.delete(candidates, first_indices), "replay")

    watermark_ms = (pending["arrived"] - delay_ms).max(
        initial=state.getCurrentWatermarkMs()
    )
    n_ready = np.searchsorted(pending["finish"], watermark_ms, "right")
    ready, pending = np.split(pending, [n_ready])
    if n_ready:
        yield from emit_with_outcome(history, "warm_up")
        yield from emit_with_outcome(ready, "accepted")
        history = np.concatenate([history, ready])[-WARM_UP_BARS:]
    buffered = np.concatenate([history, pending])
    state.update(
        (len(history), *(buffered[name].tolist() for name in _BUFFER_COLUMN_TYPES))
    )
    if len(pending):
        state.setTimeoutTimestamp(int(pending["finish"][0]))


def _classify_deliveries(messages: DataFrame, lateness_minutes: int) -> DataFrame:
    """Return every delivered candle with an `outcome` from row-level checks, null if on time."""
    points = feed.get_candle_points(messages).selectExpr(
        *(*DELIVERY_ORDER, *BAR_KEYS, *OHLCV),
        "local_timestamp_ms as arrived",
        f"end_time + {SECOND} as finish",
    )
    outcome = (
        when(~all_present(points.schema[name] for name in OHLCV), "incomplete")
        .when(expr("arrived is null or arrived < finish"), "mistimed")
        .when(col("arrived") > col("finish") + lateness_minutes * MINUTE, "late")
    )
    return points.withColumn("outcome", outcome)


def _watermark_on_time_points(points: DataFrame, delay_ms: int) -> DataFrame:
    """Filter to on-time points before watermarking, so a bad timestamp cannot finalize bars."""
    on_time = points.where("outcome is null").withColumn(
        "arrival", timestamp_millis("arrived")
    )
    return on_time.withWatermark("arrival", f"{delay_ms} milliseconds")


def _resolve_outcomes(batch_df: DataFrame, watermark_ms: int) -> DataFrame:
    """Return the rows with a final outcome, marking those dropped by the watermark as late."""
    outcome = nvl("outcome", when(col("arrived") <= watermark_ms, "late"))
    return materialize(
        batch_df.withColumn("outcome", outcome).where("outcome is not null")
    )


def _add_candle_features(bars: DataFrame) -> DataFrame:
    timeline = Timeline.of(bars, SERIES_KEYS, order=["start_time"])
    return add_indicators(bars, timeline, CANDLE_FEATURES).where("outcome = 'accepted'")


def _get_pending_bars(state: DataFrame) -> DataFrame:
    """Return the rows `settle` would emit if the watermark advanced past all buffered bars."""
    series = state.select("key.*", "value.groupState.*").where(
        "size(start_time) > n_published"
    )
    explode_expr = (
        f"posexplode(arrays_zip({', '.join(_BUFFER_COLUMN_TYPES)})) as (place, bar)"
    )
    outcome_expr = "if(place < n_published, 'warm_up', 'accepted') as outcome"
    return series.selectExpr(*SERIES_KEYS, "n_published", explode_expr).selectExpr(
        *SERIES_KEYS, "bar.*", outcome_expr
    )
