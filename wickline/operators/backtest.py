"""Backtest positions: per-bar returns, equity and drawdown, and per-series performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, try_divide, when

from wickline.functions.trading import AcceptanceCriteria, meets_criteria
from wickline.functions.values import stable_stddev, quoted
from wickline.operators.running import (
    next_value,
    previous_value,
    running_max,
    running_product,
)
from wickline.operators.timeline import Timeline

# Hourly bars in a year of 252 trading days.
BARS_PER_YEAR = 252 * 24


def add_returns(
    bars: DataFrame, timeline: Timeline, cost: str | float = 0, price: str = "close"
) -> DataFrame:
    """Add `price_return`, `turnover` and `strategy_return` to bars with a `price` and a position.

    A position earns the return from its bar's price to the next bar's. `turnover` is the absolute
    change in position from the previous bar.

    `cost` (a number or SQL expression) is the proportional fee for opening or closing one unit. The
    entry fee is charged to the first bar that holds the unit and the exit fee to the last, so a
    flat bar never has a loss. Each series starts and ends flat: its last bar has no return, so no
    position is held beyond it.
    """
    window_exprs = {"_next": next_value(price), "_held": previous_value("position")}
    df = timeline.running(timeline.blocked(bars), **window_exprs).withColumns(
        {
            "price_return": expr(f"try_divide(_next, {quoted(price)}) - 1"),
            "turnover": expr("abs(position - nvl(_held, position))"),
        }
    )
    fees = "0"
    if cost != 0:
        df = df.withColumn("_open", expr("if(price_return is null, 0, position)"))
        df = timeline.running(
            df, _before=previous_value("_open"), _after=next_value("_open")
        )
        traded_units = (
            f"greatest(abs(_open) - greatest(sign(_open) * nvl({adjacent_col}, 0), 0), 0)"
            for adjacent_col in ("_before", "_after")
        )
        fees = f"({' + '.join(traded_units)}) * double({cost})"
    # Adding 0 normalizes the -0.0 of a flat bar in a falling market to 0.0.
    returns_df = df.withColumn(
        "strategy_return", expr(f"position * price_return - {fees} + 0")
    )
    return timeline.unblocked(
        returns_df.drop(*window_exprs, "_open", "_before", "_after"), bars
    )


def build_ledger(
    bars: DataFrame,
    timeline: Timeline,
    cost: str | float = 0,
    opening_equity: str = "1",
    opening_peak: str = "null",
    price: str = "close",
) -> DataFrame:
    """Add returns (see `add_returns`), `equity`, its running `peak` and the `drawdown` from it.

    Equity compounds from 1, and the peak starts at the first bar's equity. To resume an earlier
    ledger, pass SQL expressions for its final values as `opening_equity` and `opening_peak`.
    """
    df = add_returns(timeline.blocked(bars), timeline, cost, price)
    return timeline.unblocked(
        add_equity(df, timeline, opening_equity, opening_peak), bars
    )


def add_equity(
    bars: DataFrame,
    timeline: Timeline,
    opening_equity: str = "1",
    opening_peak: str = "null",
    returns: str = "strategy_return",
) -> DataFrame:
    """Add `equity`, `peak` and `drawdown` (see `build_ledger`) to bars that have `returns`."""
    growth = running_product(expr(f"1 + nvl({quoted(returns)}, 0)"))
    df = timeline.running(timeline.blocked(bars), equity=growth)
    df = df.withColumn("equity", expr(f"{opening_equity} * equity"))
    df = timeline.running(
        df, peak=running_max(expr(f"greatest(equity, {opening_peak})"))
    )
    ledger = df.withColumn("drawdown", expr("try_divide(equity - peak, peak)"))
    return timeline.unblocked(ledger, bars)


def sharpe_ratio(
    returns: str, risk_free_return: float = 0.0, bars_per_year: int = BARS_PER_YEAR
) -> Column:
    """Return an aggregate for the annualized Sharpe ratio, which is 0 if volatility is zero."""
    stddev = stable_stddev(returns, sample=False)
    excess = avg(returns) - risk_free_return
    return when(stddev == 0, 0.0).otherwise(
        try_divide(excess, stddev) * bars_per_year**0.5
    )


def strategy_metrics(
    ledger: DataFrame,
    keys: Sequence[str],
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
    bars_per_year: int = BARS_PER_YEAR,
    risk_free_return: float = 0.0,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the bar count, any `extra_aggs`, and the ten performance metrics for each series.

    Every bar with an open position counts as a trade, and the profit factor is the ratio of the
    mean win to the mean loss. Ratios are infinite when there are no losses. `risk_free_return` is
    per bar.
    """
    totals = ledger.groupBy(*keys).agg(
        expr("count(*) as bars"),
        sharpe_ratio("strategy_return", risk_free_return, bars_per_year).alias(
            "sharpe"
        ),
        expr("min(drawdown) as max_drawdown"),
        expr("sum(turnover) as _turnover"),
        expr("count_if(position != 0) as total_trades"),
        expr("count_if(strategy_return > 0) as _wins"),
        expr("count_if(strategy_return < 0) as _losses"),
        expr("avg(if(strategy_return > 0, strategy_return, null)) as _win"),
        expr("avg(if(strategy_return < 0, strategy_return, null)) as _loss"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    )
    metrics = totals.selectExpr(
        *map(quoted, keys),
        "bars",
        *map(quoted, extra_aggs),
        "sharpe",
        "max_drawdown",
        "_turnover / bars as trade_frequency",
        "if(_losses = 0, double('infinity'), _wins / _losses) as win_loss_ratio",
        "total_trades",
        "if(total_trades = 0, 0d, _wins / total_trades) as win_rate",
        "nvl(_win, 0d) as avg_win",
        "if(win_rate = 1, 0d, _loss) as avg_loss",
        "if(avg_loss = 0, double('infinity'), abs(avg_win / avg_loss)) as profit_factor",
    )
    return metrics.withColumn("meets_criteria", meets_criteria(criteria))
