"""Aggregate backtest bars into trades and drawdown episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, product

from wickline.operators.backtest import add_returns
from wickline.operators.running import next_value, previous_value, running_sum
from wickline.operators.timeline import Timeline

# The tolerance absorbs floating-point error on a flat equity curve.
_AT_PEAK = "drawdown >= -1e-12"


def list_trades(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per contiguous long or short position, numbered from 1 per series.

    `exit_time` is the start time of the bar that closes the position, or null if it is still open.
    """
    returns = timeline.running(
        add_returns(timeline.blocked(bars), timeline),
        _held=previous_value("position"),
        _next_time=next_value("start_time"),
    )
    entry_flag = expr("if(position <=> _held, 0, 1)")
    return (
        timeline.running(
            returns.where("position != 0"), trade_no=running_sum(entry_flag)
        )
        .groupBy(*timeline.keys, "trade_no", "position")
        .agg(
            F.min("start_time").alias("entry_time"),
            _episode_end_time().alias("exit_time"),
            count("*").alias("bars_held"),
            (product(expr("1 + nvl(strategy_return, 0)")) - 1).alias("trade_return"),
        )
    )


def list_drawdowns(
    ledger: DataFrame, timeline: Timeline, min_depth: float
) -> DataFrame:
    """Return one row per drawdown episode with a depth of at least `min_depth`.

    `recovery_time` is the start time of the first bar back at the peak, or null if equity has not
    recovered yet.
    """
    episode_bars = timeline.running(
        ledger,
        _episode=running_sum(expr(f"if({_AT_PEAK}, 1, 0)")),
        _next_time=next_value("start_time"),
    )
    return (
        episode_bars.groupBy(*timeline.keys, "_episode")
        .agg(
            F.min("start_time").alias("peak_time"),
            _episode_end_time().alias("recovery_time"),
            expr(f"count_if(not {_AT_PEAK}) as bars_below"),
            F.min("drawdown").alias("depth"),
        )
        .where(col("depth") <= -min_depth)
        .drop("_episode")
    )


def _episode_end_time() -> Column:
    return expr("if(count(_next_time) = count(*), max(_next_time), null)")
