"""Streaming job that aggregates scored posts into hourly sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.sentiment import SYMBOL_HOUR, distinct_posts, hourly_sentiment
from wickline.session import materialize
from wickline.sources.store import JobOutputs, partition_by_period
from wickline.streaming.runner import Pace, StreamSource

POSTS = StreamSource(
    "sentiment_posts",
    """post_id bigint, symbol string, channel string, posted_at timestamp_ntz,
    collected_at timestamp_ntz, action_score double, sentiment_class string""",
)


def stream_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update scores and class counts per symbol and hour in `hourly_sentiment`.

    Each post is counted once, in the hour it was posted, even if collected late or repeatedly.
    """
    outputs = JobOutputs(spark, output_dir, "stream_sentiment")
    period = POSTS.period(spark, data_dir)
    posts_table = outputs.table(
        "hourly_sentiment_posts", partition_by_period(period, "hour_start")
    )
    hourly_table = outputs.table(
        "hourly_sentiment", partition_by_period(period, "hour_start")
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_posts = materialize(distinct_posts(batch_df))
        posts_table.insert_new(batch_posts, batch_posts.columns)
        hourly_table.upsert(
            hourly_sentiment(posts_table.matching(batch_posts, SYMBOL_HOUR)),
            SYMBOL_HOUR,
        )

    return POSTS.follow(data_dir, pace, process_batch, hourly_table)
