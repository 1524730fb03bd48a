"""Signal and backtest jobs for forecast runs produced by external models.

The fixed strategy trades when the edge exceeds 0.7%; the adaptive strategy selects its thresholds
by predicted regime type. Both go long only in state 1 and short only in state 2.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    min_by,
    row_number,
    struct,
)

from wickline.functions.times import TIME_ORDER, utc_date
from wickline.functions.trading import forecast_edge, regime_filtered_position
from wickline.operators.backtest import (
    BARS_PER_YEAR,
    add_returns,
    build_ledger,
    strategy_metrics,
)
from wickline.operators.regimes import summarize_regimes
from wickline.operators.sequences import split_chronologically
from wickline.operators.signals import (
    PositionRule,
    add_adaptive_signals,
    add_fixed_signals,
    add_positions,
)
from wickline.operators.timeline import Timeline
from wickline.operators.trades import list_drawdowns, list_trades
from wickline.plans.inputs import load_fixed_positions
from wickline.session import materialize
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    FORECAST_ID_COLUMNS,
    RUN_KEYS,
    filter_priced_forecasts,
    read_table,
    load_run_bars,
)

LEDGER_COLUMNS = ("position", "price_return", "strategy_return", "equity", "drawdown")
THRESHOLDS_BP = (0, 40, 50, 70, 80, 100, 150, 200)


def fixed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive long, short or flat signals and their strength using a fixed threshold."""
    signals = add_fixed_signals(
        filter_priced_forecasts(read_table(spark, data_dir, "forecast_runs"))
    )
    return signals.select(*FORECAST_ID_COLUMNS, "edge", "signal", "signal_strength")


def adaptive_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive signals from forecasts using a threshold per regime type. Writes `signals`."""
    bars, timeline = load_run_bars(spark, data_dir)
    signals = add_adaptive_signals(bars, timeline, summarize_regimes(bars, timeline))
    output_df = signals.select(
        *FORECAST_ID_COLUMNS, "edge", "regime_type", "signal", "signal_strength"
    )
    return JobOutputs(spark, output_dir, "adaptive_signals").write("signals", output_df)


def backtest_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    signal: str = "signal",
    price: str = "close",
    regime: str = "regime_pred",
    signal_threshold: float = 0.0,
) -> DataFrame:
    """Compute the fixed strategy's positions, returns, equity and drawdown. Writes `ledger`.

    A position is taken when the `signal` column exceeds `signal_threshold` in magnitude and the
    `regime` column allows that direction. Returns are computed from the `price` column. `signal`
    may name any column of the forecast runs, or `edge` for the forecast edge in percent.
    """
    ledger = _build_fixed_ledger(
        spark, data_dir, PositionRule(signal, regime, signal_threshold, price)
    )
    outputs = JobOutputs(spark, output_dir, "backtest_ledger")
    return outputs.write("ledger", ledger.select(*FORECAST_ID_COLUMNS, *LEDGER_COLUMNS))


def strategy_report(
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
    """Report the fixed strategy's ten performance metrics for each run.

    See `backtest_ledger` for the column and threshold parameters. The Sharpe ratio uses returns in
    excess of the per-bar `risk_free_return`. Writes the equity and drawdown curves to `ledger` and
    the report to `metrics`.
    """
    outputs = JobOutputs(spark, output_dir, "strategy_report")
    ledger = _build_fixed_ledger(
        spark, data_dir, PositionRule(signal, regime, signal_threshold, price)
    )
    metric_options = {
        "risk_free_return": risk_free_return,
        "bars_per_year": bars_per_year,
    }
    return write_backtest(
        outputs, ledger, RUN_KEYS, FORECAST_ID_COLUMNS, **metric_options
    )


def adaptive_strategy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the adaptive strategy's ten performance metrics for each run.

    Writes `regime_summary`, `ledger` and `metrics`.
    """
    outputs = JobOutputs(spark, output_dir, "adaptive_strategy_report")
    bars, timeline = load_run_bars(spark, data_dir)
    summary = outputs.write("regime_summary", summarize_regimes(bars, timeline))
    signals = add_adaptive_signals(timeline.blocked(bars), timeline, summary)
    ledger = build_ledger(add_positions(signals), timeline)
    return write_backtest(outputs, ledger, RUN_KEYS, (*FORECAST_ID_COLUMNS, "signal"))


def holdout_strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the adaptive strategy on the first 80% of each run with the last 20%.

    Regimes are classified on the training segment only. Each segment is backtested independently.
    """
    bars, timeline = load_run_bars(spark, data_dir)
    split_bars = split_chronologically(
        timeline.blocked(bars), timeline, labels=("train", "holdout")
    )
    split_bars = timeline.pinned(split_bars.withColumnRenamed("split", "segment"))
    summary = summarize_regimes(split_bars.where("segment = 'train'"), timeline)
    signals = add_adaptive_signals(split_bars, timeline, timeline.pinned(summary))
    segment_timeline = timeline.within("segment")
    return strategy_metrics(
        build_ledger(add_positions(signals), segment_timeline), segment_timeline.keys
    )


def signal_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds_bp: Sequence[int] = THRESHOLDS_BP,
) -> DataFrame:
    """Backtest each run at several signal thresholds, in basis points, to measure sensitivity."""
    bars, timeline = load_run_bars(spark, data_dir)
    edges = bars.withColumn("edge", forecast_edge())
    trials, trial_timeline = _replicate_per_value(
        edges, timeline, "threshold_bp", thresholds_bp
    )
    trials = trials.withColumn("threshold", expr("threshold_bp / 100"))
    positions = trials.withColumn(
        "position", regime_filtered_position("edge", "threshold")
    )
    return strategy_metrics(
        build_ledger(positions, trial_timeline), trial_timeline.keys
    )


def trading_cost_sweep(
    spark: SparkSession, data_dir: str, costs_bp: Sequence[int] = (0, 2, 5, 10, 20)
) -> DataFrame:
    """Backtest the fixed strategy at several trading costs to see which runs stay profitable.

    Costs are in basis points and are charged on the first and last bar of each trade, so wins and
    losses are still counted only over bars with an open position.
    """
    trials, trial_timeline = _replicate_per_value(
        *load_fixed_positions(spark, data_dir), "cost_bp", costs_bp
    )
    return strategy_metrics(
        build_ledger(trials, trial_timeline, cost="cost_bp / 10000"),
        trial_timeline.keys,
    )


def performance_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returns and the signals blocked by the regime filter, per run and predicted regime."""
    is_blocked = "signal != 0 and position = 0"
    return (
        add_returns(*load_fixed_positions(spark, data_dir))
        .where("regime_pred is not null")
        .groupBy(*RUN_KEYS, "regime_pred")
        .agg(
            expr("count(*) as n_bars"),
            expr("count_if(position != 0) as n_trades"),
            expr("count_if(strategy_return > 0) as n_wins"),
            expr("count_if(strategy_return < 0) as n_losses"),
            expr("nvl(sum(strategy_return), 0) as return_sum"),
            expr(f"count_if({is_blocked}) as n_blocked"),
            expr(
                f"nvl(sum(if({is_blocked}, signal * price_return, 0)), 0) as blocked_return_sum"
            ),
        )
    )


def best_runs_per_symbol(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` runs per symbol, ranked by `meets_criteria` and then by Sharpe ratio."""
    runs = read_table(spark, data_dir, "forecast_runs")
    run_symbols = runs.groupBy(*RUN_KEYS, "symbol").agg(F.min("row_id").alias("row_id"))
    run_symbols = run_symbols.groupBy(*RUN_KEYS).agg(
        min_by("symbol", "row_id").alias("symbol")
    )
    report_columns = ("run_id", "sharpe", "max_drawdown", "meets_criteria")
    metrics = strategy_metrics(_build_fixed_ledger(spark, data_dir), RUN_KEYS)
    run_metrics = materialize(
        metrics.select(*report_columns).join(run_symbols, "run_id")
    )

    rank_window = Window.partitionBy("symbol").orderBy(
        desc("meets_criteria"), desc_nulls_last("sharpe"), "run_id"
    )
    top_runs = run_metrics.withColumn("place", row_number().over(rank_window)).where(
        f"place <= {top_n}"
    )
    totals = run_metrics.groupBy("symbol").agg(
        count("*").alias("n_runs"), count_if("meets_criteria").alias("n_accepted")
    )
    return top_runs.join(totals, "symbol").select(
        "symbol", "place", *report_columns, "n_runs", "n_accepted"
    )


def daily_equity_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample each run's equity and drawdown to daily values, with each day's worst drawdown.

    Writes `daily_curves`.
    """
    daily_curves = (
        _build_fixed_ledger(spark, data_dir)
        .groupBy(*RUN_KEYS, utc_date("start_time").alias("trade_date"))
        .agg(
            count("*").alias("n_bars"),
            F.max(struct(*TIME_ORDER, "equity", "drawdown")).alias("last"),
            F.min("drawdown").alias("worst_drawdown"),
        )
        .select(
            *RUN_KEYS,
            "trade_date",
            "n_bars",
            "last.equity",
            "last.drawdown",
            "worst_drawdown",
        )
    )
    return JobOutputs(spark, output_dir, "daily_equity_curve").write(
        "daily_curves", daily_curves
    )


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fixed strategy's trades from entry to exit. The metrics count bars instead."""
    return list_trades(*load_fixed_positions(spark, data_dir))


def drawdown_episodes(
    spark: SparkSession, data_dir: str, min_depth: float = 0.01
) -> DataFrame:
    """List the fixed strategy's drawdowns of at least `min_depth`, with timing and duration."""
    positions, timeline = load_fixed_positions(spark, data_dir)
    ledger = build_ledger(timeline.blocked(positions), timeline)
    return list_drawdowns(ledger, timeline, min_depth)


def write_backtest(
    outputs: JobOutputs,
    ledger: DataFrame,
    keys: Sequence[str],
    leading_columns: Sequence[str],
    **options: Any,
) -> DataFrame:
    """Write `ledger` with `leading_columns` first, then write and return its `metrics`."""
    stored_ledger = outputs.write(
        "ledger", ledger.select(*leading_columns, *LEDGER_COLUMNS, "turnover")
    )
    return outputs.write("metrics", strategy_metrics(stored_ledger, keys, **options))


def _build_fixed_ledger(
    spark: SparkSession, data_dir: str, rule: PositionRule = PositionRule()
) -> DataFrame:
    return build_ledger(*load_fixed_positions(spark, data_dir, rule), price=rule.price)


def _replicate_per_value(
    bars: DataFrame, timeline: Timeline, param_name: str, values: Sequence[int]
) -> tuple[DataFrame, Timeline]:
    """Replicate each series per parameter value, exploding after the shuffle to keep it small."""
    shuffled = timeline.blocked(bars).repartition(*timeline.block_keys)
    return shuffled.withColumn(
        param_name, explode(lit(sorted(set(values))))
    ), timeline.within(param_name)
