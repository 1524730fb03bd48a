"""Event study operators: score bursts of posts and measure price changes around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, sqrt, try_divide

from wickline.functions.times import HOUR, period_start
from wickline.operators.indicators import WEEK_BARS
from wickline.operators.timeline import Timeline


def add_burst_scores(hourly_df: DataFrame, n_hours: int = WEEK_BARS) -> DataFrame:
    """Add `burst_score`: the z-score of `n_posts` over the symbol's last `n_hours` clock hours.

    `hourly_df` contains only hours with posts. Missing hours count as 0, which affects neither the
    sum nor the sum of squares, so no rows are generated for them. Both sums are exact.
    """

    def add_zscore(df: DataFrame, block_timeline: Timeline) -> DataFrame:
        time_window = Window.partitionBy(*block_timeline.block_keys).orderBy(
            "hour_start"
        )
        trailing_window = time_window.rangeBetween((1 - n_hours) * HOUR, 0)
        n_posts = col("n_posts")
        total = F.sum(n_posts).over(trailing_window).cast("decimal(16)")
        sum_squares = F.sum(
            n_posts.cast("decimal(12)") * n_posts.cast("decimal(12)")
        ).over(trailing_window)
        variance = (n_hours * sum_squares - total * total).cast("double") / (
            n_hours * (n_hours - 1)
        )
        deviation = n_posts - total.cast("double") / n_hours
        return df.withColumn("burst_score", try_divide(deviation, sqrt(variance)))

    timeline = Timeline.of(hourly_df, ["symbol"], order=["hour_start"])
    return timeline.rolling(hourly_df, add_zscore, before=n_hours - 1)


def compute_event_window_changes(
    bars: DataFrame, timeline: Timeline, bars_before: int, horizons: Sequence[int]
) -> DataFrame:
    """Return close price changes and regimes around the last bar of each series and `hour_start`.

    `change_before` is the percent change over the preceding `bars_before` bars, and `change_<n>`
    over the following n bars. `regime_at` is the bar's `regime_pred`, and `regime_after` is the
    value at the longest horizon. Offsets beyond either end of the series yield null.
    """
    if not horizons or min(bars_before, *horizons) < 1:
        raise ValueError("Moves are measured over one or more positive numbers of bars")

    def pct_change(start: Column, end: Column) -> Column:
        return 100 * (try_divide(end, start) - 1)

    def add_changes(df: DataFrame, block_timeline: Timeline) -> DataFrame:
        def lead(column: str, n: int) -> Column:
            return F.lead(column, n).over(block_timeline.window)

        close = col("close")
        return df.withColumns(
            {
                "_is_last": ~lead("hour_start", 1).eqNullSafe(col("hour_start")),
                "change_before": pct_change(
                    lag(close, bars_before).over(block_timeline.window), close
                ),
                **{
                    f"change_{n}": pct_change(close, lead("close", n)) for n in horizons
                },
                "regime_at": col("regime_pred"),
                "regime_after": lead("regime_pred", max(horizons)),
            }
        )

    with_hour_df = bars.withColumn("hour_start", period_start("start_time", "1h"))
    changes_df = timeline.rolling(
        with_hour_df, add_changes, bars_before, max(horizons)
    ).where("_is_last")
    return changes_df.drop(
        "_is_last", *(name for name in bars.columns if name not in timeline.keys)
    )
