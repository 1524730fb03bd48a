"""Selecting the latest candles needs no shuffle when each bar was fetched only once."""

from tests.shuffles import get_shuffle_columns
from wickline.sources.tables import SERIES_KEYS, get_latest_candles


def test_candles_without_duplicates_are_not_shuffled(spark):
    id_exprs = (f"id as {name}" for name in ("row_id", "start_time", "fetched_at"))
    latest_df = get_latest_candles(
        spark.range(50).selectExpr(*id_exprs, *(f"'x' {key}" for key in SERIES_KEYS))
    )
    assert get_shuffle_columns(latest_df) == [] and latest_df.count() == 50
