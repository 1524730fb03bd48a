"""Approximate and exact quantiles per series, and quantile-based outlier clipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    when,
)

from wickline.functions.values import quoted
from wickline.operators.cuts import IS_CUT
from wickline.operators.lookup import lookup_join
from wickline.operators.running import running_sum, series_sum
from wickline.operators.timeline import Timeline
from wickline.session import materialize

# The rank error of an approximate quantile over n values is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
# Half-width of the approximate bracket around an exact quantile, as a fraction of the ranks.
_BRACKET_MARGIN = 10 / SKETCH_ACCURACY


def approx_quantiles(column: str, **levels: float) -> list[Column]:
    """Build named, non-interpolated approximate quantile aggregates from one mergeable sketch."""
    sketch = percentile_approx(column, list(levels.values()), SKETCH_ACCURACY)
    return [sketch[i].alias(name) for i, name in enumerate(levels)]


def exact_quantiles(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute `<column>_quantiles` per series: an array with one value per level, ignoring nulls.

    Level q of n sorted values lies at position q*(n - 1), interpolated linearly. The values of an
    unsplit series are sorted as one array. Those of a split series are counted, ranked across
    tasks, and selected at the target positions.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"Quantile levels lie between 0 and 1, unlike {list(levels)}")
    blocked_df = timeline.blocked(df)
    if not timeline.cuts:
        return _quantiles_by_sorting(blocked_df, timeline.keys, columns, levels)
    unsplit = _quantiles_by_sorting(
        blocked_df.where(f"not {IS_CUT}"), timeline.keys, columns, levels
    )
    return unsplit.unionByName(
        _quantiles_by_ranking(
            timeline.cut_rows(blocked_df), timeline.keys, columns, levels
        )
    )


def clip_to_quantiles(
    df: DataFrame,
    timeline: Timeline,
    source_by_output: Mapping[str, str],
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Add an output column per `source_by_output` entry, clipped to its series' quantiles."""
    columns = list(dict.fromkeys(source_by_output.values()))
    df = timeline.pinned(df)
    bounds = exact_quantiles(df, timeline, columns, [lower, upper])

    def clip_sql(column: str) -> str:
        value = quoted(column)
        limits = quoted(f"{column}_quantiles")
        return f"if({value} is null, null, least(greatest({value}, {limits}[0]), {limits}[1]))"

    clipped = [
        expr(clip_sql(source)).alias(name) for name, source in source_by_output.items()
    ]
    # Spark loses the partitioning by series on materialization, so a plain join would shuffle the rows.
    if timeline.cuts:
        return lookup_join(df, bounds, timeline.keys, "left").select(
            *df.columns, *clipped
        )
    return timeline.attach(df, bounds).select(*df.columns, *clipped)


def _quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute the same result as Spark's `percentile`, without its hash table of boxed values."""

    def quantile(values: str, level: float) -> Column:
        position = f"({level}d * (size({values}) - 1))"
        low = f"floor({position})"
        high = f"ceil({position})"
        low_value = f"get({values}, int({low}))"
        high_value = f"get({values}, int({high}))"
        interpolated = (
            f"({high} - {position}) * {low_value} + ({position} - {low}) * {high_value}"
        )
        return expr(f"if({low_value} = {high_value}, {low_value}, {interpolated})")

    def quantile_array(values: str) -> Column:
        return when(
            size(values) > 0, F.array(*(quantile(values, level) for level in levels))
        )

    sorted_arrays = [
        sort_array(collect_list(col(name).cast("double"))) for name in columns
    ]
    collected = df.groupBy(*keys).agg(
        *(array.alias(f"_values_{i}") for i, array in enumerate(sorted_arrays))
    )
    quantile_columns = [
        quantile_array(f"_values_{i}").alias(f"{name}_quantiles")
        for i, name in enumerate(columns)
    ]
    return collected.select(*keys, *quantile_columns)


def _quantiles_by_ranking(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    exploded = posexplode(F.array(*(col(name).cast("double") for name in columns)))
    values = df.select(*keys, exploded.alias("_column", "_value")).where(
        "_value is not null"
    )
    group_keys = (*keys, "_column")
    grouped = _snap_to_bracket_edges(values, group_keys, levels).groupBy(
        *group_keys, "_value"
    )
    counts = materialize(grouped.agg(expr("count(*) as _count")))
    value_timeline = Timeline.of(counts, group_keys, order=["_value"])
    ranked = value_timeline.running(
        counts, _reached=running_sum("_count"), _n=series_sum("_count")
    )

    def quantile_sql(column_index: int, level: float) -> str:
        position = f"{level}d * (_n - 1)"
        low_value, high_value = (
            f"min(if(_column = {column_index} and _reached > {round_fn}({position}), _value, null))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max(if(_column = {column_index}, {position} % 1, null))"
        return f"{low_value} + {fraction} * ({high_value} - {low_value})"

    quantile_columns = [
        F.array(*(expr(quantile_sql(i, level)) for level in levels)).alias(
            f"{name}_quantiles"
        )
        for i, name in enumerate(columns)
    ]
    return ranked.groupBy(*keys).agg(*quantile_columns)


def _snap_to_bracket_edges(
    values: DataFrame, group_keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Snap values outside the brackets around the quantile levels to a bracket edge.

    This preserves the order, and therefore the quantiles, but leaves few distinct values to
    shuffle. Groups too small for a bracket to span several ranks are left unchanged.
    """
    edges = [
        min(max(level + offset, 0.0), 1.0)
        for level in levels
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketches = values.groupBy(*group_keys).agg(
        count("*").alias("_n"),
        percentile_approx("_value", edges, SKETCH_ACCURACY).alias("_at"),
    )
    brackets = sketches.where(f"_n >= {SKETCH_ACCURACY}").drop("_n")
    lower_edge_indices = range(0, len(edges), 2)
    in_bracket = " or ".join(
        f"_value between _at[{i}] and _at[{i + 1}]" for i in lower_edge_indices
    )
    edges_below = ", ".join(
        f"if(_at[{i}] < _value, _at[{i}], null)" for i in range(len(edges))
    )
    snapped = f"if(_at is null or {in_bracket}, _value, greatest(array_min(_at), {edges_below}))"
    with_brackets = lookup_join(
        values, brackets, group_keys, "left", spread_by=["_value"]
    )
    return with_brackets.withColumn("_value", expr(snapped))
