"""Jobs for individual technical features and full feature tables. Each returns one row per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickline.operators import indicators as ind
from wickline.operators.asof import asof_join
from wickline.operators.cleaning import clean_numeric_text, complete_rows
from wickline.operators.features import (
    PROXY_INDICATORS,
    add_features,
    add_proxy_features,
)
from wickline.operators.indicators import (
    VOLATILITY_BARS,
    Indicator,
    add_indicators,
    output_names,
)
from wickline.operators.sentiment import distinct_posts, hourly_sentiment
from wickline.operators.smoothing import add_macd
from wickline.operators.timeline import Timeline
from wickline.session import run_concurrently, materialize
from wickline.sources.store import JobOutputs
from wickline.sources.tables import (
    CANDLE_ID_COLUMNS,
    METRIC_ID_COLUMNS,
    OHLC,
    OHLCV,
    SYMBOL_KEYS,
    load_candle_bars,
    filter_complete_candles,
    read_table,
    read_time_series,
)


def candle_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moving_average_bars: int = ind.MOVING_AVERAGE_BARS,
) -> DataFrame:
    """Clean the candles and add all 47 technical features. Writes `candle_features`."""
    features = add_features(*load_candle_bars(spark, data_dir), moving_average_bars)
    return JobOutputs(spark, output_dir, "candle_feature_table").write(
        "candle_features", features
    )


def onchain_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both on-chain sources and add the features that apply to their columns.

    Writes `flows_features` and `chain_features`, and returns the union of their features.
    """
    outputs = JobOutputs(spark, output_dir, "onchain_feature_table")
    source_tables = {"flows": "exchange_flows", "chain": "utxo_values"}

    def build_features(source: str) -> DataFrame:
        raw = read_time_series(spark, data_dir, source_tables[source])
        features = add_features(complete_rows(raw), Timeline.of(raw, SYMBOL_KEYS))
        return outputs.write(f"{source}_features", features).withColumn(
            "source", lit(source)
        )

    flows, chain = run_concurrently(spark, build_features, source_tables)
    metrics = ("inflow_volume", "inflow_mean", "median_usd")
    return flows.unionByName(chain, allowMissingColumns=True).select(
        "source",
        *METRIC_ID_COLUMNS,
        *(
            f"{metric}_{feature}"
            for metric in metrics
            for feature in ("pct_change", "ma_20")
        ),
        *(
            f"inflow_volume_{feature}_{n}h"
            for feature in ("momentum", "zscore")
            for n in VOLATILITY_BARS
        ),
    )


def open_interest_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean open interest and add the 35 features that do not use volume. Writes `oi_features`."""
    raw = read_time_series(spark, data_dir, "open_interest")
    timeline = Timeline.of(raw, SYMBOL_KEYS)
    cleaned = clean_numeric_text(raw, SYMBOL_KEYS, OHLC).select(
        *METRIC_ID_COLUMNS, *OHLC
    )
    outputs = JobOutputs(spark, output_dir, "open_interest_feature_table")
    return outputs.write("oi_features", add_features(cleaned, timeline)).drop(*OHLC)


def change_and_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-bar percent change and 20-bar moving average of each OHLCV column."""
    factories = (ind.percent_change, ind.moving_average)
    return _compute_candle_indicators(
        spark, data_dir, *(factory(name) for name in OHLCV for factory in factories)
    )


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price rate of change over 12, 24, 48 and 96 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.rate_of_change())


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RSI using simple moving averages over 12, 24, 48 and 96 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.relative_strength())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper and lower Bollinger Bands and relative width over 12, 24, 48 and 96 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.bollinger_bands())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling price volatility over 24, 48 and 96 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.volatility())


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its 24-bar moving average."""
    return _compute_candle_indicators(spark, data_dir, ind.true_range())


def close_to_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close relative to the highest high and lowest low of the last 48 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.close_to_extremes())


def volume_momentum_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume momentum ratio and z-score over the last 24, 48 and 96 bars."""
    return _compute_candle_indicators(
        spark, data_dir, ind.volume_momentum(), ind.volume_zscore()
    )


def synthetic_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a funding rate proxy from eight-bar price and volume changes."""
    return _compute_candle_indicators(spark, data_dir, ind.synthetic_funding())


def illiquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price range per unit of volume, and its deviation from the last 168 bars."""
    return _compute_candle_indicators(spark, data_dir, ind.illiquidity())


def proxy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute proxies for exchange flows and large-holder activity from price and volume alone."""
    proxies = add_proxy_features(*load_candle_bars(spark, data_dir))
    return proxies.select(*CANDLE_ID_COLUMNS, *output_names(PROXY_INDICATORS))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average convergence divergence (MACD) line, signal line and histogram."""
    bars, timeline = load_candle_bars(spark, data_dir)
    return add_macd(bars.select(*CANDLE_ID_COLUMNS, "close"), timeline).drop("close")


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the sentiment of its symbol's nearest hour with posts."""
    bars = filter_complete_candles(read_time_series(spark, data_dir, "candles")).select(
        *CANDLE_ID_COLUMNS
    )
    return with_nearest_sentiment(bars, data_dir)


def with_nearest_sentiment(bars: DataFrame, data_dir: str) -> DataFrame:
    """As-of join bars to the symbol's nearest `hourly_sentiment` row, adding `sentiment_time`."""
    posts = read_table(bars.sparkSession, data_dir, "sentiment_posts")
    sentiment = hourly_sentiment(distinct_posts(posts))
    sentiment_series = sentiment.withColumnRenamed(
        "hour_start", "start_time"
    ).withColumn("row_id", lit(0))
    joined = asof_join(bars, {"hour": materialize(sentiment_series)}, SYMBOL_KEYS)
    return joined.withColumnRenamed("start_time_hour", "sentiment_time").drop(
        "row_id_hour"
    )


def _compute_candle_indicators(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    bars = add_indicators(*load_candle_bars(spark, data_dir), indicators)
    return bars.select(*CANDLE_ID_COLUMNS, *output_names(indicators))
