"""Streaming job that tracks each run's position, equity and drawdown from incoming forecasts.

In addition to the bars, each run's ledger is stored as one summary row per period. Each batch
replays a run from the last stored period before the one containing its earliest new bar, starting
from that period's opening equity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from wickline.functions.times import TIME_ORDER
from wickline.functions.trading import AcceptanceCriteria
from wickline.operators.backtest import build_ledger
from wickline.operators.cleaning import last_per_key
from wickline.operators.signals import add_fixed_signals, add_positions
from wickline.operators.timeline import Timeline
from wickline.session import materialize
from wickline.sources.store import JobOutputs, StoredTable, partition_by_period
from wickline.sources.tables import (
    FORECAST_ID_COLUMNS,
    RUN_KEYS,
    filter_priced_forecasts,
)
from wickline.streaming.runner import Pace, StreamSource

_PERIOD_KEY = (*RUN_KEYS, "period")

FORECASTS = StreamSource(
    "forecast_runs",
    """row_id bigint, run_id bigint, symbol string, start_time bigint, close double,
    forecast double, regime int, regime_pred int""",
)


def stream_equity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    drawdown_limit: float = AcceptanceCriteria().max_drawdown,
) -> DataFrame:
    """Track each run's fixed strategy and its first drawdown limit breach in `run_status`."""
    outputs = JobOutputs(spark, output_dir, "stream_equity")
    period = FORECASTS.period(spark, data_dir)
    bars_table = outputs.table("run_status_bars", partition_by_period(period))
    periods_table = outputs.table("run_status_periods")
    status_table = outputs.table("run_status")

    def process_batch(forecasts: DataFrame) -> None:
        positions = add_positions(add_fixed_signals(filter_priced_forecasts(forecasts)))
        new_bars = positions.selectExpr(
            *FORECAST_ID_COLUMNS,
            "close",
            "position",
            f"{bars_table.partitioning} as period",
        )
        bars_table.insert_new(new_bars, ["row_id"])
        start_points = materialize(_get_replay_start_points(new_bars, periods_table))
        replay_periods = materialize(
            _get_periods_to_replay(new_bars, periods_table, start_points)
        )
        ledger = _replay_ledger(
            bars_table.matching(replay_periods, _PERIOD_KEY), start_points
        )
        periods_table.upsert(_summarize_periods(ledger, drawdown_limit), _PERIOD_KEY)
        status_table.upsert(
            _summarize_runs(periods_table.matching(start_points, RUN_KEYS)), RUN_KEYS
        )

    return FORECASTS.follow(data_dir, pace, process_batch, status_table)


def _get_replay_start_points(
    new_bars: DataFrame, periods_table: StoredTable
) -> DataFrame:
    """Return the period to replay each changed run from, with its opening equity and peak.

    A new bar also changes the previous bar's return, and that bar may be in an earlier period.
    """
    changed_runs = new_bars.groupBy(*RUN_KEYS).agg(
        F.min("period").alias("first_changed")
    )
    if not periods_table.exists:
        null_openings = [
            f"double(null) as opening_{name}" for name in ("equity", "peak")
        ]
        return changed_runs.selectExpr(
            *RUN_KEYS, "first_changed as replay_from", *null_openings
        )
    opening = lag("last_bar").over(Window.partitionBy(*RUN_KEYS).orderBy("period"))
    earlier_periods = (
        periods_table.read()
        .join(changed_runs, "run_id")
        .where("period < first_changed")
    )
    openings = earlier_periods.select(*RUN_KEYS, "period", opening.alias("opening"))
    previous_period = last_per_key(openings, RUN_KEYS, ["period"])
    return changed_runs.join(previous_period, "run_id", "left").selectExpr(
        *RUN_KEYS,
        "nvl(period, first_changed) as replay_from",
        "opening.equity as opening_equity",
        "opening.peak as opening_peak",
    )


def _get_periods_to_replay(
    new_bars: DataFrame, periods_table: StoredTable, start_points: DataFrame
) -> DataFrame:
    """Return the periods to replay for each run, each with a `start_time` within that period."""
    changed_periods = new_bars.groupBy(*_PERIOD_KEY).agg(
        F.min("start_time").alias("start_time")
    )
    if not periods_table.exists:
        return changed_periods
    stored_periods = (
        periods_table.read().join(start_points, "run_id").where("period >= replay_from")
    )
    return changed_periods.unionByName(
        stored_periods.select(*_PERIOD_KEY, "last_bar.start_time")
    )


def _replay_ledger(bars: DataFrame, start_points: DataFrame) -> DataFrame:
    timeline = Timeline.of(bars, RUN_KEYS)
    replay_bars = timeline.attach(timeline.blocked(bars), start_points, "inner").where(
        "period >= replay_from"
    )
    return build_ledger(
        replay_bars,
        timeline,
        opening_equity="nvl(opening_equity, 1)",
        opening_peak="opening_peak",
    )


def _summarize_periods(ledger: DataFrame, drawdown_limit: float) -> DataFrame:
    breach_time = when(col("drawdown") < drawdown_limit, col("start_time"))
    return ledger.groupBy(*RUN_KEYS, "period").agg(
        count("*").alias("bars"),
        F.max(struct(*TIME_ORDER, "position", "equity", "peak", "drawdown")).alias(
            "last_bar"
        ),
        F.min("drawdown").alias("max_drawdown"),
        F.min(breach_time).alias("breach_time"),
    )


def _summarize_runs(period_summaries: DataFrame) -> DataFrame:
    runs = period_summaries.groupBy(*RUN_KEYS).agg(
        F.sum("bars").alias("bars"),
        F.max("last_bar").alias("last_bar"),
        F.min("max_drawdown").alias("max_drawdown"),
        F.min("breach_time").alias("breach_time"),
    )
    return runs.selectExpr(
        *RUN_KEYS,
        "bars",
        "last_bar.start_time as last_time",
        *("last_bar.position", "last_bar.equity", "last_bar.drawdown"),
        *("max_drawdown", "breach_time"),
    )
