"""Jobs that profile, clean and reshape the raw source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from wickline.functions.times import HOUR, INTERVAL_MS
from wickline.functions.values import all_present, parse_decimal
from wickline.operators import cleaning
from wickline.operators.candles import count_faults, find_gaps, resample
from wickline.operators.indicators import add_indicators, percent_change
from wickline.operators.quantiles import clip_to_quantiles, approx_quantiles
from wickline.operators.timeline import Timeline
from wickline.sources.scans import SOURCE_TABLES
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    CANDLE_ID_COLUMNS,
    METRIC_ID_COLUMNS,
    OHLC,
    OHLCV,
    SERIES_KEYS,
    SYMBOL_KEYS,
    load_candle_bars,
    get_latest_candles,
    read_time_series,
)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, completeness and time range of each raw source table."""

    def profile_table(table_name: str) -> DataFrame:
        df = read_time_series(spark, data_dir, table_name)
        return df.agg(
            lit(table_name).alias("source"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            count_if(all_present(df.schema, blank_is_missing=True)).alias(
                "complete_rows"
            ),
            count_distinct("symbol").alias("n_symbols"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )

    return reduce(DataFrame.unionByName, map(profile_table, SOURCE_TABLES))


def candle_faults(
    spark: SparkSession, data_dir: str, jump_threshold: float = 0.25
) -> DataFrame:
    """Count the candles that cleaning drops and the suspicious ones it retains, per series."""
    candles = read_time_series(spark, data_dir, "candles").select(
        *CANDLE_ID_COLUMNS, *OHLCV
    )
    return count_faults(candles, Timeline.of(candles, SERIES_KEYS), jump_threshold)


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete candles, add a timestamp, and number each series' bars in time order."""
    bars, timeline = load_candle_bars(spark, data_dir)
    numbered = cleaning.with_datetime(timeline.numbered(bars, "bar_no"))
    return numbered.select(*CANDLE_ID_COLUMNS, "datetime", "bar_no", *OHLCV)


def clean_open_interest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast open interest to numeric and drop incomplete rows.

    The cast is all-or-nothing per symbol and column. Columns that remain strings are listed in
    the `unconverted_columns` output.
    """
    raw = read_time_series(spark, data_dir, "open_interest")
    timeline = Timeline.of(raw, SYMBOL_KEYS)
    unconverted = JobOutputs(spark, output_dir, "clean_open_interest").write(
        "unconverted_columns",
        cleaning.find_unconvertible_columns(raw, SYMBOL_KEYS, OHLC),
    )
    cleaned = cleaning.clean_numeric_text(raw, SYMBOL_KEYS, OHLC, unconverted)
    numbered = cleaning.with_datetime(timeline.numbered(cleaned, "bar_no"))
    text_columns = [f"{name}_text" for name in OHLC]
    return numbered.select(
        *METRIC_ID_COLUMNS, "datetime", "bar_no", *OHLC, *text_columns
    )


def numeric_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which open interest columns can be cast to numeric per symbol, and why others fail."""
    raw = read_time_series(spark, data_dir, "open_interest")
    return cleaning.audit_numeric_text(raw, SYMBOL_KEYS, OHLC)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or unparseable open interest values within each symbol."""
    raw = read_time_series(spark, data_dir, "open_interest")
    parsed = raw.select(
        *METRIC_ID_COLUMNS, *(parse_decimal(name).alias(name) for name in OHLC)
    )
    return cleaning.fill_forward(parsed, Timeline.of(raw, SYMBOL_KEYS), OHLC)


def clip_outliers(
    spark: SparkSession, data_dir: str, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip price changes and volumes to exact per-series quantiles."""
    bars, timeline = load_candle_bars(spark, data_dir)
    changes = add_indicators(
        timeline.blocked(bars), timeline, [percent_change("close")]
    )
    column_mapping = {"change_clipped": "close_pct_change", "volume_clipped": "volume"}
    clipped = clip_to_quantiles(
        changes.drop(*OHLC), timeline, column_mapping, lower, upper
    )
    return clipped.select(
        *CANDLE_ID_COLUMNS,
        "close_pct_change",
        "change_clipped",
        "volume",
        "volume_clipped",
    )


def outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-series outlier bounds for price changes and volume using quantile sketches."""
    changes = add_indicators(
        *load_candle_bars(spark, data_dir), [percent_change("close")]
    )
    return changes.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_bars"),
        count("close_pct_change").alias("n_changes"),
        *approx_quantiles(
            "close_pct_change", change_p01=0.01, change_p50=0.5, change_p99=0.99
        ),
        *approx_quantiles("volume", volume_p01=0.01, volume_p50=0.5, volume_p99=0.99),
    )


def resample_ohlcv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_intervals: Sequence[str] = ("4h", "1d", "1w", "1M"),
) -> DataFrame:
    """Resample minute and hourly candles to longer intervals, using each bar's latest record.

    Writes `resampled_candles`, partitioned by target interval.
    """
    source_intervals = [
        name for name, duration_ms in INTERVAL_MS.items() if duration_ms <= HOUR
    ]
    candles = read_time_series(spark, data_dir, "candles").where(
        col("bar_interval").isin(source_intervals)
    )
    resampled = resample(
        get_latest_candles(cleaning.complete_rows(candles, OHLCV)),
        SERIES_KEYS,
        target_intervals,
    )
    outputs = JobOutputs(spark, output_dir, "resample_ohlcv")
    return outputs.write(
        "resampled_candles", resampled, partition_by=["target_interval"]
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps in each series, which row-based indicator windows silently span."""
    return find_gaps(*load_candle_bars(spark, data_dir))
