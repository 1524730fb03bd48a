"""Helpers for missing values, numeric strings and numeric aggregates.

The library always represents a missing value as null. Spark orders NaN above every number, so NaN
is converted to null on ingestion, and division by zero returns null instead of raising an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# Optional sign, ASCII digits with optional point, optional exponent. A plain cast is too lenient:
# it also accepts 'nan', '1d' and '12f'.
_DECIMAL_PATTERN = (
    r"\A *[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *\z"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_decimal(name: str) -> Column:
    """Check whether a string column holds a decimal number. Null input returns null."""
    return expr(f"{quoted(name)} rlike r'{_DECIMAL_PATTERN}'")


def parse_decimal(name: str) -> Column:
    """Parse a string column as a double, returning null if it is not a valid decimal."""
    return when(is_decimal(name), expr(f"try_cast({quoted(name)} as double)"))


def is_blank(name: str) -> Column:
    """Check whether a string column is null, empty or only spaces."""
    return expr(f"coalesce(trim({quoted(name)}), '') = ''")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({quoted(name)}) < double('infinity'), {quoted(name)}, null)")


def all_finite(names: Iterable[str]) -> Column:
    """Check whether all the given numeric columns hold finite values."""
    conditions = [f"abs(double({quoted(name)})) < double('infinity')" for name in names]
    return expr(f"({' and '.join(conditions) or 'true'}) is true")


def all_present(
    fields: Iterable[StructField], blank_is_missing: bool = False
) -> Column:
    """Check that no field is null, NaN or, if `blank_is_missing` is set, a blank string."""
    conditions = []
    for field in fields:
        name = quoted(field.name)
        conditions.append(f"{name} is not null")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            conditions.append(f"not isnan({name})")
        elif blank_is_missing and isinstance(field.dataType, StringType):
            conditions.append(f"trim({name}) != ''")
    return expr(" and ".join(conditions))


def stable_stddev(name: str, sample: bool) -> Column:
    """Return a standard deviation aggregate that is exactly 0 when all values are equal.

    Merging partial aggregates introduces floating-point error, which would give a constant column
    a huge z-score or Sharpe ratio.
    """
    column = quoted(name)
    stddev = f"stddev_samp({column})" if sample else f"stddev_pop({column})"
    return expr(f"if(min({column}) = max({column}), 0d * {stddev}, {stddev})")
