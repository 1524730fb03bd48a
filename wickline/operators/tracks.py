"""Features and nearest-time joins for long-format readings, whose fields are not fixed by a schema.

A track is the series of readings for one source, symbol and field. A new source or field adds rows,
not columns, so the query plan stays the same however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from wickline.operators import indicators as ind
from wickline.operators.asof import asof_join
from wickline.operators.lookup import lookup_join
from wickline.operators.timeline import Timeline

_DAY_BARS = 24


def get_track_feature_names(average_bars: int = ind.MOVING_AVERAGE_BARS) -> list[str]:
    """Return the names of the columns that `add_track_features` adds."""
    return [
        "pct_change",
        f"ma_{average_bars}",
        f"rsi_{_DAY_BARS}h",
        f"zscore_{_DAY_BARS}h",
    ]


def add_track_features(
    readings: DataFrame, timeline: Timeline, average_bars: int = ind.MOVING_AVERAGE_BARS
) -> DataFrame:
    """Add the percent change and moving average of `reading`, plus field-specific features.

    Rows whose `field` contains "close" or "price" get the RSI, and "volume" the z-score.
    """
    indicator_specs = [
        (ind.percent_change("reading"), ""),
        (ind.moving_average("reading", average_bars), ""),
        (ind.relative_strength("reading", [_DAY_BARS]), "close|price"),
        (ind.volume_zscore("reading", [_DAY_BARS]), "volume"),
    ]
    features = [
        when(col("field").rlike(field_pattern), col(*indicator.outputs)).alias(name)
        for (indicator, field_pattern), name in zip(
            indicator_specs, get_track_feature_names(average_bars)
        )
    ]
    with_indicators = ind.add_indicators(
        readings, timeline, [indicator for indicator, _ in indicator_specs]
    )
    return with_indicators.select(*readings.columns, *features)


def list_tracks(readings: DataFrame, track_keys: Sequence[str]) -> DataFrame:
    """Return `n_readings`, `first_time` and `last_time` for each track."""
    return readings.groupBy(*track_keys).agg(
        count("*").alias("n_readings"),
        F.min("start_time").alias("first_time"),
        F.max("start_time").alias("last_time"),
    )


def mark_common_range(
    df: DataFrame, tracks: DataFrame, source_keys: Sequence[str]
) -> DataFrame:
    """Add `in_common_range`: whether the row is within the time range of every source of its symbol."""
    source_ranges = tracks.groupBy("symbol", *source_keys).agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    common_ranges = source_ranges.groupBy("symbol").agg(
        F.max("first_time").alias("_from"), F.min("last_time").alias("_to")
    )
    in_common_range = expr("start_time between _from and _to").alias("in_common_range")
    return lookup_join(df, common_ranges, ["symbol"], "inner").select(
        *df.columns, in_common_range
    )


def merge_tracks(
    bars: DataFrame, readings: DataFrame, tracks: DataFrame, track_keys: Sequence[str]
) -> DataFrame:
    """Return one row per bar and track of its symbol, with the nearest reading and its `match_time`.

    `readings` must have a `row_id` to break timestamp ties. A track with no readings yields nulls.
    """
    bar_tracks = lookup_join(bars, tracks.select(*track_keys), ["symbol"], "inner")
    merged = asof_join(
        bar_tracks.selectExpr("*", "0L as row_id"), {"match": readings}, track_keys
    )
    return merged.withColumnRenamed("start_time_match", "match_time").drop(
        "row_id", "row_id_match"
    )
