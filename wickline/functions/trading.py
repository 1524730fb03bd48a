"""Trading strategy rules: regime types, forecast edge, signals, positions and acceptance."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from wickline.functions.values import quoted


class Thresholds(NamedTuple):
    """Edge thresholds in percent: go long above `long` and short below `short`."""

    long: float
    short: float


class AcceptanceCriteria(NamedTuple):
    """Minimum metrics for accepting a strategy. Only the win/loss ratio bound is exclusive."""

    sharpe: float = 1.8
    max_drawdown: float = -0.40
    trade_frequency: float = 0.03
    win_loss_ratio: float = 1.0


# Signal thresholds: trading with a regime's trend requires less edge than trading against it.
REGIME_THRESHOLDS = {
    "bull": Thresholds(0.5, -0.7),
    "bear": Thresholds(1.0, -0.4),
    "choppy": Thresholds(0.8, -0.8),
}
FIXED_THRESHOLDS = Thresholds(0.7, -0.7)
FULL_STRENGTH_EDGE = 5.0

# States in which the regime filter allows long and short positions, respectively.
RISING_STATE, FALLING_STATE = 1, 2


def lowest_return_state(n_states: int) -> int:
    """Return the state with the lowest mean return in a fitted model with `n_states` states."""
    return FALLING_STATE if n_states > FALLING_STATE else 0


def regime_type() -> Column:
    """Classify as bull or bear if `mean_return` exceeds `volatility` in magnitude, else choppy."""
    return expr("""case
            when mean_return > 0 and sharpe > 1 then 'bull'
            when mean_return < 0 and -mean_return > volatility then 'bear'
            else 'choppy'
        end""")


def forecast_edge(forecast: str = "forecast", price: str = "close") -> Column:
    """Return the percent change from price to forecast, or null if either is missing or invalid."""
    return expr(
        f"100 * (try_divide(nanvl({quoted(forecast)}, null), {quoted(price)}) - 1)"
    )


def signal(thresholds: Thresholds = FIXED_THRESHOLDS) -> Column:
    """Return 1 if `edge` is above the long threshold, -1 if below the short threshold, else 0."""
    long, short = thresholds
    return expr(
        f"case when edge > {long}d then 1 when edge < {short}d then -1 else 0 end"
    )


def adaptive_signal(
    by_regime: Mapping[str, Thresholds] = REGIME_THRESHOLDS,
    fallback: Thresholds = FIXED_THRESHOLDS,
) -> Column:
    """Return the signal using per-`regime_type` thresholds, or `fallback` if not `has_regimes`."""
    signal_expr = when(expr("not has_regimes"), signal(fallback))
    for regime, thresholds in by_regime.items():
        signal_expr = signal_expr.when(col("regime_type") == regime, signal(thresholds))
    return signal_expr.otherwise(0)


def signal_strength(max_edge: float = FULL_STRENGTH_EDGE) -> Column:
    """Scale the absolute `edge` to [0, 1], clipping at `max_edge`."""
    return expr(f"least(abs(nvl(edge, 0)), {max_edge}d) / {max_edge}d")


def regime_filtered_position(
    signal_col: str = "signal",
    threshold: float | str = 0.0,
    regime_col: str = "regime_pred",
    long_state: int = RISING_STATE,
    short_state: int | str = FALLING_STATE,
) -> Column:
    """Return 1 above `threshold` in the long state, -1 below its negative in the short state.

    All other rows get 0. String arguments are column names.
    """
    signal_col = quoted(signal_col)
    regime_col = quoted(regime_col)
    threshold_sql = (
        quoted(threshold) if isinstance(threshold, str) else f"({threshold}d)"
    )
    return expr(f"""case
            when {regime_col} = {long_state} and {signal_col} > {threshold_sql} then 1
            when {regime_col} = {short_state} and {signal_col} < -{threshold_sql} then -1
            else 0
        end""")


def meets_criteria(criteria: AcceptanceCriteria = AcceptanceCriteria()) -> Column:
    """Return whether a row's metrics meet the acceptance criteria; false if any is null."""
    return expr(f"""(sharpe >= {criteria.sharpe}d
            and max_drawdown >= {criteria.max_drawdown}d
            and trade_frequency >= {criteria.trade_frequency}d
            and win_loss_ratio > {criteria.win_loss_ratio}d) is true""")
