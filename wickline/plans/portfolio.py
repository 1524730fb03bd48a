"""Portfolio backtest across all forecast runs, with positions sized by signal strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wickline.operators.backtest import BARS_PER_YEAR, sharpe_ratio
from wickline.operators.portfolio import (
    add_weights,
    get_latest_bars_with_returns,
    portfolio_curve,
)
from wickline.operators.regimes import summarize_regimes
from wickline.operators.signals import PositionRule, add_adaptive_signals
from wickline.session import passing_checkpoints
from wickline.sources.scratch import ScratchDirectory
from wickline.sources.store import JobOutputs
from wickline.sources.tables import FORECAST_ID_COLUMNS, load_run_bars


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    signal: str = "signal",
    price: str = "close",
    regime: str = "regime_pred",
    signal_threshold: float = 0.0,
    risk_free_return: float = 0.0,
    bars_per_year: int = BARS_PER_YEAR,
) -> DataFrame:
    """Backtest all runs as one portfolio, reporting exposure, return, equity and drawdown by time.

    A bar's stake is the adaptive strategy's position times its signal strength. A position is taken
    where the `signal` column exceeds `signal_threshold` and the `regime` column agrees. Returns are
    computed from the `price` column. Bars are deduplicated by run and time, keeping the last
    delivered.

    Writes each bar's weight and return to `portfolio_bars`, the result to `portfolio_curve`, and
    the Sharpe ratio and maximum drawdown to `portfolio_metrics`. The Sharpe ratio uses
    `risk_free_return` as the per-bar risk-free rate.
    """
    outputs = JobOutputs(spark, output_dir, "portfolio_backtest")
    with passing_checkpoints(), ScratchDirectory(spark, "stakes") as scratch:
        bars, timeline = load_run_bars(spark, data_dir, keep_symbol=True)
        summary = timeline.pinned(summarize_regimes(bars, timeline))
        signals = add_adaptive_signals(timeline.blocked(bars), timeline, summary)
        positions = PositionRule(signal, regime, signal_threshold, price).add_positions(
            signals
        )
        sized_positions = positions.withColumn(
            "stake", expr("position * signal_strength")
        )
        columns = [*FORECAST_ID_COLUMNS, "symbol", "position", "stake", "bar_return"]
        latest_bars = get_latest_bars_with_returns(
            timeline.pinned(sized_positions), timeline, price
        ).select(*columns)
        weighted_bars = outputs.write(
            "portfolio_bars", add_weights(scratch.keep(latest_bars))
        )
        curve = outputs.write("portfolio_curve", portfolio_curve(weighted_bars))
    metrics = curve.select(
        count("*").alias("bars"),
        sharpe_ratio("portfolio_return", risk_free_return, bars_per_year).alias(
            "sharpe"
        ),
        F.min("drawdown").alias("max_drawdown"),
    )
    outputs.write("portfolio_metrics", metrics)
    return curve
