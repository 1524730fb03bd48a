"""Streaming job that scores the live feed with stored models and updates trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.models.forecasting import add_forecasts
from wickline.models.network import Network
from wickline.models.regime_model import RegimeModel
from wickline.models.regime_scoring import decode_regimes, track_regimes
from wickline.operators.cleaning import last_per_key
from wickline.operators.features import MODEL_INPUT_NAMES as INPUTS
from wickline.operators.features import MODEL_INPUTS, add_model_inputs
from wickline.operators.indicators import lookback
from wickline.operators.regimes import summarize_regimes
from wickline.operators.running import running_max
from wickline.operators.sequences import WINDOW_BARS
from wickline.operators.signals import add_adaptive_signals, add_positions
from wickline.operators.timeline import Timeline
from wickline.plans.forecasting import load_stored_network
from wickline.plans.inputs import NETWORK_ROW_WEIGHT, load_model_bars
from wickline.plans.regimes import load_stored_regime_model
from wickline.session import materialize, passing_checkpoints
from wickline.sources import feed
from wickline.sources.feature_table import BarTable
from wickline.sources.store import JobOutputs, partition_by_period
from wickline.sources.tables import BAR_KEYS, SERIES_KEYS
from wickline.streaming.candles import FEED_STREAM
from wickline.streaming.runner import Pace

_SIGNAL_COLUMNS = (
    *BAR_KEYS,
    *"close regime_pred forecast regime_type signal signal_strength position".split(),
)
_WARM_UP_BARS = lookback(MODEL_INPUTS) + WINDOW_BARS


@passing_checkpoints()
def stream_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    regime_model: str = "three_state",
    network: str = "basic",
) -> DataFrame:
    """Score live bars with a stored regime model and network, and derive adaptive signals.

    Writes every bar to `live_signals` and the latest bar per series to `current_signals`. A bar's
    regime is the final state of the most likely path up to that bar. Path scores are stored with
    each bar, so a batch resumes from the bar before its earliest new one, and a late bar causes
    all later bars to be rescored. Regime types are computed once from the historical candles and
    stored in `live_signals_types`.
    """
    model = load_stored_regime_model(spark, data_dir, regime_model)
    forecaster = load_stored_network(spark, data_dir, network)
    outputs = JobOutputs(spark, output_dir, "stream_signals")
    period = FEED_STREAM.period(spark, data_dir)
    bars_table = outputs.table("live_signals_bars", partition_by_period(period))
    signals_table = BarTable(outputs, "live_signals", period, order=["start_time"])
    regime_types_table = outputs.table("live_signals_types")
    current_table = outputs.table("current_signals")
    if not regime_types_table.exists:
        history, timeline = load_model_bars(spark, data_dir)
        labelled = materialize(
            decode_regimes(timeline.pinned(history), timeline, INPUTS, model)
        )
        regime_types_table.replace(summarize_regimes(labelled, timeline))

    def process_batch(messages: DataFrame) -> None:
        incoming_bars = materialize(feed.deduplicate_deliveries(messages))
        bars_table.merge_first(incoming_bars, BAR_KEYS, feed.DELIVERY_ORDER)
        merged_bars = materialize(
            bars_table.matching(incoming_bars, BAR_KEYS).select(
                *BAR_KEYS, "close", "volume"
            )
        )
        context_bars = signals_table.around_changes(
            merged_bars, before=_WARM_UP_BARS, after=None
        )
        live_timeline = Timeline.of(
            context_bars, SERIES_KEYS, signals_table.order, NETWORK_ROW_WEIGHT
        )
        signals = add_adaptive_signals(
            _rescore_bars(context_bars, live_timeline, model, forecaster),
            live_timeline,
            regime_types_table.read(),
        )
        updates = materialize(
            add_positions(signals).select(*_SIGNAL_COLUMNS, "volume", "path_scores")
        )
        # Write `live_signals` last, because a retried batch detects changes by comparing against it.
        current_table.upsert(
            last_per_key(updates, SERIES_KEYS, signals_table.order).select(
                *_SIGNAL_COLUMNS
            ),
            SERIES_KEYS,
        )
        signals_table.stored.upsert(updates, BAR_KEYS)

    all_signals = FEED_STREAM.follow(
        data_dir, pace, process_batch, signals_table.stored
    )
    latest = current_table.read().select(*BAR_KEYS, lit(True).alias("is_current"))
    flagged = all_signals.join(latest, list(BAR_KEYS), "left")
    return flagged.selectExpr(*_SIGNAL_COLUMNS, "is_current is true as is_current")


def _rescore_bars(
    context_bars: DataFrame, timeline: Timeline, model: RegimeModel, network: Network
) -> DataFrame:
    """Recompute forecasts and regimes for each series from its first changed bar onward."""

    def forecast_blocks(padded_bars: DataFrame, block_timeline: Timeline) -> DataFrame:
        return add_forecasts(
            add_model_inputs(padded_bars, block_timeline),
            block_timeline,
            INPUTS,
            network,
            "stale",
        )

    flagged = timeline.pinned(
        timeline.running(context_bars, stale=running_max("changed"))
    )
    initial_scores = None
    if "path_scores" in context_bars.columns:
        valid_scores = flagged.where("not stale").select(*BAR_KEYS, "path_scores")
        initial_scores = materialize(
            last_per_key(valid_scores, SERIES_KEYS, timeline.order).drop("start_time")
        )
    bars = flagged.select(*BAR_KEYS, "close", "volume", "stale")
    stale_bars = timeline.pinned(
        timeline.rolling(bars, forecast_blocks, before=_WARM_UP_BARS).where("stale")
    )
    return track_regimes(stale_bars, timeline, INPUTS, model, initial_scores)
