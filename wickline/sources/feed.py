"""Parse the topics of live feed messages and explode their data points into rows.

A topic is `PROVIDER|ENDPOINT?symbol=SYMBOL&PERIOD`, with the two parameters in either order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, substring_index, when

from wickline.functions.times import (
    DAY,
    HOUR,
    INTERVAL_MS,
    MINUTE,
    MONTH,
    SECOND,
    WEEK,
    interval_length_ms,
)
from wickline.functions.values import all_finite
from wickline.operators.cleaning import complete_rows, keep_first_per_key
from wickline.sources.tables import BAR_KEYS, OHLCV

MESSAGE_SCHEMA = """
    message_id bigint, conn_id string, topic string,
    points array<struct<start_time: bigint, open: double, high: double, low: double,
                        close: double, volume: double, reading: double>>,
    local_timestamp_ms bigint, msg_type string"""

DELIVERY_ORDER = ("message_id", "point_no")
READING_KEYS = ("provider", "endpoint", "symbol", "period_ms", "start_time")
HOURLY_INFLOW_FILTER = (
    "provider = 'flowfeed' and endpoint = 'inflow' and period = 'window=hour'"
)

# Map a topic's period parameter to the period length in milliseconds.
_CANDLE_PERIODS = {
    f"interval={name}": length_ms for name, length_ms in INTERVAL_MS.items()
}
_METRIC_PERIODS = {
    "window=min": MINUTE,
    "window=hour": HOUR,
    "window=day": DAY,
    "i=10m": 10 * MINUTE,
    "i=1h": HOUR,
    "i=24h": DAY,
    "i=1w": WEEK,
    "i=1month": MONTH,
}

_NAME_PATTERN = "[^|?&=]++"
_SYMBOL = f"symbol={_NAME_PATTERN}"
_PERIOD = f"{_NAME_PATTERN}={_NAME_PATTERN}"
_TOPIC_PATTERN = rf"\A{_NAME_PATTERN}\|{_NAME_PATTERN}\?(?:{_SYMBOL}&{_PERIOD}|{_PERIOD}&{_SYMBOL})\z"


def parse_topic(messages: DataFrame) -> DataFrame:
    """Add provider, endpoint, symbol, period and `period_ms` (null for an invalid topic)."""
    first_param = "substring_index(substring_index(topic, '?', -1), '&', 1)"
    second_param = "substring_index(topic, '&', -1)"
    is_symbol_first = "contains(topic, '?symbol=')"
    parsed = messages.selectExpr(
        "*",
        "substring_index(topic, '|', 1) as provider",
        "substring_index(substring_index(topic, '?', 1), '|', -1) as endpoint",
        f"substring_index(if({is_symbol_first}, {first_param}, {second_param}), '=', -1) as symbol",
        f"if({is_symbol_first}, {second_param}, {first_param}) as period",
    )
    period_ms = when(
        col("endpoint") == "candle", interval_length_ms("period", _CANDLE_PERIODS)
    ).otherwise(interval_length_ms("period", _METRIC_PERIODS))
    return parsed.withColumn(
        "period_ms", when(col("topic").rlike(_TOPIC_PATTERN), period_ms)
    )


def explode_points(messages: DataFrame) -> DataFrame:
    """Explode messages with a valid topic into one row per point, including incomplete points.

    `end_time` is the last second of the point's period.
    """
    return (
        parse_topic(messages)
        .where("period_ms is not null")
        .selectExpr("* except (points)", "posexplode(points) as (point_no, _point)")
        .selectExpr("* except (_point)", "_point.*")
        .withColumn("end_time", expr(f"start_time + period_ms - {SECOND}"))
        .withColumn("bar_interval", substring_index("period", "=", -1))
    )


def get_candle_points(messages: DataFrame) -> DataFrame:
    """Return all candle points with a `start_time`, including duplicates and incomplete points."""
    points = explode_points(messages).where(
        "endpoint = 'candle' and start_time is not null"
    )
    return points.drop("reading")


def get_complete_candle_points(messages: DataFrame) -> DataFrame:
    """Return the candle points that have all five OHLCV values, including duplicates."""
    return complete_rows(get_candle_points(messages), OHLCV).select(
        *BAR_KEYS, *DELIVERY_ORDER, *OHLCV
    )


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Keep the first complete delivery of each bar, dropping replays after a reconnect."""
    return keep_first_per_key(
        get_complete_candle_points(messages), BAR_KEYS, DELIVERY_ORDER
    )


def get_metric_points(messages: DataFrame) -> DataFrame:
    """Return all on-chain metric points with a `start_time` and a value, including duplicates."""
    points = explode_points(messages).where(
        "endpoint != 'candle' and start_time is not null"
    )
    return complete_rows(points.drop("bar_interval", *OHLCV), ["reading"])


def get_rejected_deliveries(messages: DataFrame, need_all_values: bool) -> DataFrame:
    """Return rejected messages (null `point_no`) and rejected points, each with a `reason`."""
    parsed = parse_topic(messages)
    message_columns = ("message_id", "conn_id", "topic", "local_timestamp_ms")
    is_ack = "msg_type <=> 'ack' and topic is null and points is null"
    rejected_messages = parsed.where(
        f"period_ms is null and not ({is_ack})"
    ).selectExpr(
        *message_columns,
        "int(null) as point_no",
        "points",
        "'unreadable_topic' as reason",
    )
    rejected_points = (
        parsed.where("period_ms is not null")
        .selectExpr(
            *message_columns, "endpoint", "posexplode(points) as (point_no, _point)"
        )
        .selectExpr("*", "_point.*", "array(_point) as points")
        .select(
            *message_columns,
            "point_no",
            "points",
            _rejection_reason(need_all_values).alias("reason"),
        )
        .where("reason is not null")
    )
    return keep_first_per_key(
        rejected_messages.unionByName(rejected_points), DELIVERY_ORDER, ["reason"]
    )


def _rejection_reason(need_all_values: bool) -> Column:
    reason = when(isnull("start_time"), "no_start_time")
    if need_all_values:
        return reason.when(
            (col("endpoint") == "candle") & ~all_finite(OHLCV), "incomplete"
        )
    return reason
