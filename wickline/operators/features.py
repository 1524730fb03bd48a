"""Select and compute features based on a table's column names and types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from wickline.operators import indicators as ind
from wickline.operators.indicators import MOVING_AVERAGE_BARS, Indicator, add_indicators
from wickline.operators.timeline import Timeline

# Numeric columns that hold timestamps or IDs rather than measures.
TIME_AND_ID_COLUMNS = ("start_time", "end_time", "t", "row_id", "bar_no")

# The three input features of the saved regime models and networks, in the order they expect.
MODEL_INPUTS = (
    ind.percent_change("close"),
    ind.volatility("close", [24]),
    ind.volume_momentum("volume", [24]),
)
MODEL_INPUT_NAMES = tuple(ind.output_names(MODEL_INPUTS))

PROXY_INDICATORS = (ind.exchange_flow_proxy(), ind.whale_activity_proxy())


def get_measure_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric measure columns, excluding booleans and temporary columns (`_x`)."""
    excluded_cols = {*TIME_AND_ID_COLUMNS, *exclude}
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType)
        and field.name not in excluded_cols
        and not field.name.startswith("_")
    ]


def choose_features(
    columns: Sequence[str], ma_bars: int = MOVING_AVERAGE_BARS
) -> list[Indicator]:
    """Return the indicators that apply to the given measure columns.

    Every measure gets a percent change and a moving average. Names containing 'close' or 'price'
    are treated as prices, and names containing 'volume' as volumes. The remaining indicators
    require specific candle columns.
    """
    derived_suffixes = ("_pct_change", f"_ma_{ma_bars}")
    columns = [name for name in columns if not name.endswith(derived_suffixes)]
    available_cols = set(columns)
    indicators: list[Indicator] = []
    for name in columns:
        indicators += [ind.percent_change(name), ind.moving_average(name, ma_bars)]
    for price in _filter_columns_by_keyword(columns, "close", "price"):
        factories = (
            ind.rate_of_change,
            ind.relative_strength,
            ind.bollinger_bands,
            ind.volatility,
        )
        indicators += [factory(price) for factory in factories]
    if available_cols >= {"open", "high", "low", "close"}:
        indicators += [ind.true_range(), ind.close_to_extremes()]
    for volume in _filter_columns_by_keyword(columns, "volume"):
        indicators += [ind.volume_momentum(volume), ind.volume_zscore(volume)]
    if available_cols >= {"close", "volume"}:
        indicators.append(ind.synthetic_funding())
    if available_cols >= {"high", "low", "close", "volume"}:
        indicators.append(ind.illiquidity())
    close_cols = _filter_columns_by_keyword(columns, "close")
    futures_cols = _filter_columns_by_keyword(close_cols, "futures", "perp")
    spot_cols = _filter_columns_by_keyword(close_cols, "spot")
    if futures_cols and spot_cols:
        indicators.append(ind.futures_basis(futures_cols[-1], spot_cols[-1]))
    return indicators


def add_features(
    df: DataFrame, timeline: Timeline, ma_bars: int = MOVING_AVERAGE_BARS
) -> DataFrame:
    """Add all features that apply to the table's columns (47 for a candle table)."""
    columns = get_measure_columns(df.schema, exclude=(*timeline.keys, *timeline.order))
    return add_indicators(df, timeline, choose_features(columns, ma_bars))


def add_proxy_features(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add proxies for on-chain activity. Return `df` unchanged if close or volume is missing."""
    if not {"close", "volume"} <= set(df.columns):
        return df
    return add_indicators(df, timeline, PROXY_INDICATORS)


def add_model_inputs(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the columns listed in `MODEL_INPUT_NAMES`."""
    return add_indicators(df, timeline, MODEL_INPUTS)


def _filter_columns_by_keyword(columns: Iterable[str], *keywords: str) -> list[str]:
    return [name for name in columns if any(keyword in name for keyword in keywords)]
