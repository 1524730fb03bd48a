"""Test that clipping broadcasts its bounds and that its quantiles match Spark's `percentile`."""

from pyspark.sql.functions import lit, percentile

from tests.shuffles import get_shuffle_columns
from wickline.operators.quantiles import exact_quantiles
from wickline.operators.timeline import Timeline
from wickline.plans.cleaning import clip_outliers
from wickline.session import BLOCK_ROWS_KEY


def test_materialized_bars_are_joined_to_bounds_without_shuffle(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, "240")
    assert get_shuffle_columns(clip_outliers(session, odd_dir)) == []


def test_exact_quantiles_match_spark_percentile(spark):
    value_expr = "if(id % 5 = 0, null, round(sin(id), 1)) as value"
    df = spark.range(300).selectExpr("int(sqrt(id)) as series", value_expr)
    probabilities = [0.0, 0.01, 0.5, 0.99, 1.0]
    expected = (
        df.groupBy("series").agg(percentile("value", lit(probabilities))).collect()
    )
    actual = exact_quantiles(
        df, Timeline(("series",)), ["value"], probabilities
    ).collect()
    assert dict(actual) == dict(expected)
