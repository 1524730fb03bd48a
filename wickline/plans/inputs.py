"""Loaders for the input tables shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.cleaning import require_columns
from wickline.operators.features import MODEL_INPUTS, add_model_inputs
from wickline.operators.indicators import lookback
from wickline.operators.sequences import WINDOW_BARS
from wickline.operators.signals import PositionRule, add_fixed_signals
from wickline.operators.timeline import Timeline
from wickline.sources.tables import (
    load_candle_bars,
    load_run_bars,
    with_open_interest_flag,
)

# A recurrent network has a high per-row cost, so it benefits from smaller blocks.
NETWORK_ROW_WEIGHT = 4


def load_model_bars(
    spark: SparkSession,
    data_dir: str,
    flag_open_interest: bool = False,
    row_weight: int = 1,
    on_windows: Callable[[DataFrame, Timeline], DataFrame] | None = None,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Timeline]:
    """Load complete candles with their close, three model inputs and block, plus the timeline.

    `flag_open_interest` adds `oi_available`. `on_windows` is an optional transform over each bar's
    window of inputs; it reuses their shuffle. `keep` lists additional candle columns to retain.
    """
    bars, timeline = load_source_bars(
        spark, data_dir, flag_open_interest, row_weight, keep
    )
    is_expensive = bool(on_windows) and row_weight > 1
    return with_model_inputs(bars, timeline, on_windows, is_expensive, keep), timeline


def load_source_bars(
    spark: SparkSession,
    data_dir: str,
    flag_open_interest: bool = False,
    row_weight: int = 1,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Timeline]:
    """Load the bars from which `load_model_bars` computes the model inputs, plus the timeline."""
    bars, timeline = load_candle_bars(spark, data_dir, row_weight)
    columns_to_drop = {"open", "high", "low"}.difference(keep)
    bars = require_columns(bars, *keep, what="Table candles").drop(*columns_to_drop)
    if flag_open_interest:
        bars = timeline.pinned(with_open_interest_flag(bars, data_dir))
    return bars, timeline


def with_model_inputs(
    bars: DataFrame,
    timeline: Timeline,
    on_windows: Callable[[DataFrame, Timeline], DataFrame] | None = None,
    is_expensive: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the model inputs to bars from `load_source_bars`.

    An expensive `on_windows` transform repartitions its blocks, so `is_expensive` repartitions them
    up front to avoid a second shuffle.
    """

    def compute_inputs(df: DataFrame, block_timeline: Timeline) -> DataFrame:
        df = add_model_inputs(
            block_timeline.spread(df) if is_expensive else df, block_timeline
        )
        df = df if "volume" in keep else df.drop("volume")
        return on_windows(df, block_timeline) if on_windows else df

    lookback_bars = lookback(MODEL_INPUTS) + (WINDOW_BARS if on_windows else 0)
    return timeline.rolling(
        timeline.blocked(bars), compute_inputs, before=lookback_bars
    )


def load_fixed_positions(
    spark: SparkSession, data_dir: str, position_rule: PositionRule = PositionRule()
) -> tuple[DataFrame, Timeline]:
    """Load the forecast runs with the fixed strategy's signals and positions, plus the timeline."""
    bars, timeline = load_run_bars(spark, data_dir)
    return position_rule.add_positions(add_fixed_signals(bars)), timeline
