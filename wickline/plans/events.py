"""Event study of market moves around news events, detected as spikes in post volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wickline.models.regime_scoring import decode_regimes
from wickline.operators.events import add_burst_scores, compute_event_window_changes
from wickline.operators.features import MODEL_INPUT_NAMES, add_model_inputs
from wickline.operators.lookup import lookup_join
from wickline.operators.sentiment import SYMBOL_HOUR, distinct_posts, hourly_sentiment
from wickline.operators.timeline import Timeline
from wickline.plans.regimes import load_stored_regime_model
from wickline.session import materialize
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    SERIES_KEYS,
    SYMBOL_KEYS,
    filter_complete_candles,
    read_table,
    read_time_series,
)


def sentiment_event_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_posts: int = 5,
    score_threshold: float = 3.0,
    bars_before: int = 24,
    horizons: Sequence[int] = (1, 24),
    regime_model: str = "three_state",
) -> DataFrame:
    """Measure changes in each provider's hourly close and regime around every burst of posts.

    An event is an hour in which a symbol's post count is at least `min_posts` and more than
    `score_threshold` standard deviations above that of the trailing week. Changes are measured
    from the series' last bar in that hour, looking back `bars_before` bars and ahead by each of
    `horizons`, and are null where the required bar is missing.
    Writes `sentiment_events`, which also includes events for symbols without candles.
    """
    model = load_stored_regime_model(spark, data_dir, regime_model)
    posts = distinct_posts(read_table(spark, data_dir, "sentiment_posts"))
    is_event = (col("n_posts") >= min_posts) & (col("burst_score") > score_threshold)
    events = add_burst_scores(materialize(hourly_sentiment(posts))).where(is_event)
    events = JobOutputs(spark, output_dir, "sentiment_event_study").write(
        "sentiment_events", events
    )

    hourly_candles = read_time_series(spark, data_dir, "candles").where(
        "bar_interval = '1h'"
    )
    bars = lookup_join(
        filter_complete_candles(hourly_candles),
        events.select(*SYMBOL_KEYS).distinct(),
        SYMBOL_KEYS,
        "semi",
    )
    series_sizes = materialize(
        bars.groupBy(*SERIES_KEYS).agg(count("*").alias("_rows"))
    )
    timeline = Timeline.of(bars, SERIES_KEYS, sizes=series_sizes)
    inputs = add_model_inputs(
        timeline.blocked(bars.drop("open", "high", "low")), timeline
    )
    regimes = decode_regimes(
        timeline.pinned(inputs), timeline, MODEL_INPUT_NAMES, model
    )
    changes = compute_event_window_changes(
        timeline.pinned(regimes), timeline, bars_before, horizons
    )

    event_stats = events.select(*SYMBOL_HOUR, "n_posts", "mean_score", "burst_score")
    provider_events = lookup_join(
        event_stats,
        series_sizes.select("provider", *SYMBOL_KEYS),
        SYMBOL_KEYS,
        "inner",
        ["hour_start"],
    )
    return provider_events.join(
        changes.drop("bar_interval"), ["provider", *SYMBOL_HOUR], "left"
    )
