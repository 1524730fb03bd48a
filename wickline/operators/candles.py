"""OHLCV candle operators: resampling, gap detection and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wickline.functions.times import DAY, INTERVAL_MS, interval_length_ms, period_start
from wickline.functions.values import all_present
from wickline.operators.running import previous_value
from wickline.operators.timeline import Timeline


def resample(
    bars: DataFrame, keys: Sequence[str], target_intervals: Sequence[str]
) -> DataFrame:
    """Resample bars to one row per series, `target_interval` and `period_start`.

    `start_time` must be unique within a series. Bars are pre-aggregated to the longest period that
    divides all target intervals, so each additional target only costs a pass over that smaller
    table.
    """
    periods = [
        struct(
            lit(interval).alias("target_interval"),
            period_start("start_time", interval).alias("period_start"),
        )
        for interval in target_intervals
    ]
    df = bars.withColumn("n_bars", lit(1))
    if len(target_intervals) > 1:
        step_ms = gcd(DAY, *(INTERVAL_MS[interval] for interval in target_intervals))
        df = df.withColumn("_step", expr(f"start_time - pmod(start_time, {step_ms})"))
        df = _aggregate_ohlcv(df, [*keys, "_step"]).withColumnRenamed(
            "_step", "start_time"
        )
    exploded_df = df.select("*", inline(array(*periods)))
    return _aggregate_ohlcv(exploded_df, [*keys, "target_interval", "period_start"])


def find_gaps(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per gap between consecutive bars. Unknown intervals yield no gaps."""
    interval_ms = interval_length_ms("bar_interval")
    times_df = bars.select(
        *timeline.keys, *timeline.order, interval_ms.alias("_length")
    )
    return (
        timeline.running(times_df, last_before=previous_value("start_time"))
        .select(
            *timeline.keys,
            "last_before",
            col("start_time").alias("first_after"),
            expr("(start_time - last_before) div _length - 1 as missing_bars"),
        )
        .where("missing_bars > 0")
    )


def count_faults(
    candles: DataFrame, timeline: Timeline, jump_threshold: float
) -> DataFrame:
    """Count the raw candles that fail each quality check, per series. A candle can fail several.

    All checks except `n_incomplete` consider only complete candles. A jump is a close whose
    relative change from the previous close exceeds `jump_threshold`, given as a fraction.
    """
    is_complete = all_present(candles.schema)
    df = candles.withColumn("_bar", when(is_complete, struct("start_time", "close")))
    checks = {
        "n_repeated": "start_time = _prior.start_time",
        "n_inconsistent": "high < greatest(open, close, low) or low > least(open, close)",
        "n_unpriced": "least(open, high, low, close) <= 0",
        "n_idle": "volume = 0",
        "n_jumps": f"abs(close - _prior.close) > {jump_threshold}d * abs(_prior.close)",
    }
    counts = [
        expr(f"count_if(_bar is not null and ({sql})) as {name}")
        for name, sql in checks.items()
    ]
    return (
        timeline.running(df, _prior=previous_value("_bar"))
        .groupBy(*timeline.keys)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(_bar is null) n_incomplete"),
            *counts,
        )
    )


def _aggregate_ohlcv(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bars.groupBy(*keys).agg(
        min_by("open", "start_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "start_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_bars").alias("n_bars"),
    )
