"""Conversion of forecasts into long (1), short (-1) or flat (0) signals."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wickline.functions import trading
from wickline.functions.trading import FIXED_THRESHOLDS, REGIME_THRESHOLDS, Thresholds
from wickline.functions.values import finite_or_null
from wickline.operators.cleaning import complete_rows, require_columns
from wickline.operators.regimes import add_regime_type
from wickline.operators.running import next_value, running_sum
from wickline.operators.timeline import Timeline


class PositionRule(NamedTuple):
    """The signal, regime and price columns and the signal threshold used to derive positions."""

    signal: str = "signal"
    regime: str = "regime_pred"
    threshold: float = 0.0
    price: str = "close"

    def add_positions(self, signals: DataFrame) -> DataFrame:
        """Drop rows without a price and add `position`, which is flat if signal or regime is missing."""
        require_columns(
            signals, self.signal, self.regime, self.price, what="The table of signals"
        )
        valid_df = complete_rows(signals, [self.price]).withColumn(
            "_value", finite_or_null(self.signal)
        )
        position = trading.regime_filtered_position(
            "_value", self.threshold, self.regime
        )
        return valid_df.withColumn("position", position).drop("_value")


def add_fixed_signals(
    bars: DataFrame, thresholds: Thresholds = FIXED_THRESHOLDS
) -> DataFrame:
    """Add `edge`, `signal` and `signal_strength` using a fixed pair of thresholds."""
    return _add_signals(bars, trading.signal(thresholds))


def add_adaptive_signals(
    bars: DataFrame,
    timeline: Timeline,
    regime_summary: DataFrame,
    thresholds_by_type: Mapping[str, Thresholds] = REGIME_THRESHOLDS,
    fallback: Thresholds = FIXED_THRESHOLDS,
    target: str = "close",
) -> DataFrame:
    """Add `regime_type`, `edge`, `signal` and `signal_strength`.

    Thresholds depend on the type that `regime_summary` assigns to the bar's `regime_pred`. A state
    without a type stays flat, and a series without any typed state uses `fallback`. `target` is the
    column that was forecast.
    """
    with_regime_type = add_regime_type(
        bars, timeline, regime_summary, regime="regime_pred"
    )
    signal = trading.adaptive_signal(thresholds_by_type, fallback)
    return _add_signals(with_regime_type, signal, target).drop("has_regimes")


def add_positions(signals: DataFrame) -> DataFrame:
    """Add `position`: the signal if it matches the predicted regime's direction, otherwise 0."""
    return signals.withColumn("position", trading.regime_filtered_position())


def join_next_forecasts(
    bars: DataFrame, timeline: Timeline, forecasts: DataFrame
) -> DataFrame:
    """Join each bar to the forecast for the next bar's `row_id`.

    This is the forecast available at the bar's close. Bars before the first match in a series are
    dropped. All later bars are kept, so that each return spans one bar.
    """
    next_forecasts = forecasts.withColumnRenamed("row_id", "_ahead").withColumn(
        "_found", lit(1)
    )
    joined = timeline.running(bars, _ahead=next_value("row_id")).join(
        next_forecasts, "_ahead", "left"
    )
    with_match_count = timeline.running(
        timeline.pinned(joined), _seen=running_sum("_found")
    )
    return with_match_count.where("_seen > 0").drop("_ahead", "_found", "_seen")


def _add_signals(bars: DataFrame, signal: Column, target: str = "close") -> DataFrame:
    with_edge = bars.withColumn("edge", trading.forecast_edge(price=target))
    return with_edge.withColumns(
        {"signal": signal, "signal_strength": trading.signal_strength()}
    )
