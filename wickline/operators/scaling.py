"""Standardization of model inputs, per series or globally.

An input is a numeric column. Large numbers of inputs are best passed as one array column, which
keeps Spark's query plans narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count, expr, lit, nvl
from pyspark.sql.types import ArrayType

from wickline.functions.values import all_finite, finite_or_null, quoted
from wickline.operators.timeline import Timeline


class NoUsableRows(ValueError):
    """Raised when there are no valid rows to fit a model on."""

    def __init__(self, inputs: Sequence[str]) -> None:
        super().__init__(
            f"No row is fit for training on {list(inputs)}. Indicators are missing while they warm "
            "up and where they divide by zero, so the series may be too short."
        )


def has_inputs(df: DataFrame, inputs: Sequence[str]) -> Column:
    """Return a condition that is true for rows with a finite value for every input."""
    array_columns = _get_array_columns(df, inputs)
    is_valid = all_finite(name for name in inputs if name not in array_columns)
    for column in map(quoted, array_columns):
        # array_contains is false only if the array contains neither the value nor a null.
        is_valid &= expr(
            f"array_contains({column}, double('nan')) is false "
            f"and greatest(array_max({column}), -array_min({column})) < double('infinity')"
        )
    return is_valid


def fit_scaler(df: DataFrame, keys: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `input_means` and `input_scales` per key over rows with all inputs finite.

    The scale is the population standard deviation, or 1 for a constant input. Keys with no valid
    rows are omitted.
    """
    grouped = df.where(has_inputs(df, inputs)).groupBy(*keys or [lit(True)])
    scale = "if(min[n] = max[n], 1d, sqrt(value * (n_rows - 1) / n_rows))"
    return grouped.agg(
        count("*").alias("n_rows"), *_moment_aggregates(df, inputs)
    ).selectExpr(
        *map(quoted, keys),
        "n_rows",
        "mean as input_means",
        f"transform(variance, (value, n) -> {scale}) as input_scales",
    )


def standardize(
    df: DataFrame,
    timeline: Timeline,
    scaler: DataFrame,
    inputs: Sequence[str],
    output_names: Sequence[str],
) -> DataFrame:
    """Add the standardized scalar `inputs` as `output_names`, imputing 0 before scaling if missing."""
    scaled = {
        name: (nvl(finite_or_null(column), lit(0)) - expr(f"input_means[{i}]"))
        / expr(f"input_scales[{i}]")
        for i, (column, name) in enumerate(zip(inputs, output_names, strict=True))
    }
    parameters = scaler.select(*timeline.keys, "input_means", "input_scales")
    return (
        timeline.attach(df, parameters)
        .withColumns(scaled)
        .drop("input_means", "input_scales")
    )


def _moment_aggregates(df: DataFrame, inputs: Sequence[str]) -> list[Column]:
    """Build aggregates for the mean, sample variance, min and max of all inputs, as four arrays."""
    metrics = ("mean", "variance", "min", "max")
    array_columns = _get_array_columns(df, inputs)
    if not array_columns:
        sql_by_metric = {
            metric: ", ".join(f"{metric}({quoted(x)})" for x in inputs)
            for metric in metrics
        }
        return [
            expr(f"array({sql}) as {metric}") for metric, sql in sql_by_metric.items()
        ]
    input_arrays = [
        col(x) if x in array_columns else array(col(x).cast("double")) for x in inputs
    ]
    summary = Summarizer.metrics(*metrics).summary(
        array_to_vector(concat(*input_arrays))
    )
    return [vector_to_array(summary[metric]).alias(metric) for metric in metrics]


def _get_array_columns(df: DataFrame, inputs: Sequence[str]) -> list[str]:
    return [name for name in inputs if isinstance(df.schema[name].dataType, ArrayType)]
