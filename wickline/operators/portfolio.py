"""Portfolio backtesting across runs and symbols with shared capital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wickline.functions.values import quoted
from wickline.operators.backtest import add_equity
from wickline.operators.lookup import lookup_join
from wickline.operators.running import next_value
from wickline.operators.timeline import Timeline
from wickline.session import materialize


def get_latest_bars_with_returns(
    bars: DataFrame, timeline: Timeline, price_column: str
) -> DataFrame:
    """Keep the latest bar per series and timestamp, and add its forward return as `bar_return`.

    The return is 0 for the last bar of a series and when the price is zero.
    """
    with_next_time = timeline.running(bars, _next_time=next_value("start_time"))
    latest = timeline.pinned(
        with_next_time.where("not _next_time <=> start_time").drop("_next_time")
    )
    bar_return = expr(
        f"nvl(try_divide(_next, {quoted(price_column)}) - 1, 0) as bar_return"
    )
    return timeline.running(latest, _next=next_value(price_column)).select(
        *bars.columns, bar_return
    )


def add_weights(bars: DataFrame) -> DataFrame:
    """Add `weight` (a bar's `stake` times its share of capital) and `n_symbols` per timestamp.

    At each timestamp, capital is split equally among symbols and then among each symbol's bars.
    """
    group_keys = ["start_time", "symbol"]
    bar_counts = materialize(bars.groupBy(*group_keys).agg(count("*").alias("_n_bars")))
    symbol_counts = bar_counts.groupBy("start_time").agg(count("*").alias("n_symbols"))
    counts = lookup_join(
        bar_counts, symbol_counts, ["start_time"], "inner", spread_by=["symbol"]
    )
    weight = expr("stake / (n_symbols * _n_bars) + 0")
    return (
        lookup_join(bars, counts, group_keys, "inner")
        .withColumn("weight", weight)
        .drop("_n_bars")
    )


def portfolio_curve(weighted_bars: DataFrame) -> DataFrame:
    """Compute the portfolio's exposures, return, equity and drawdown for each timestamp.

    The curve is a single long series, which is split into blocks like any other.
    """
    totals = weighted_bars.groupBy("start_time").agg(
        expr("max(n_symbols) as n_symbols"),
        expr("count(*) as n_runs"),
        expr("sum(weight) as net_exposure"),
        expr("least(sum(abs(weight)), 1) as gross_exposure"),
        expr("sum(weight * bar_return) as portfolio_return"),
    )
    portfolio = materialize(totals.withColumn("_portfolio", lit(0)))
    timeline = Timeline.of(portfolio, ["_portfolio"], order=["start_time"])
    curve = add_equity(portfolio, timeline, returns="portfolio_return")
    return curve.select(*totals.columns, "equity", "drawdown")
