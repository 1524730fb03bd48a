"""Raw data cleaning: column checks, null filtering, numeric casts, deduplication, forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from wickline.functions.times import TIME_ORDER
from wickline.functions.values import all_present, is_blank, is_decimal
from wickline.operators.lookup import lookup_join
from wickline.operators.running import previous_value
from wickline.operators.timeline import Timeline
from wickline.session import BROADCAST_ROWS_KEY, materialize, get_setting

# Number of hashes that count as one row towards the broadcast row limit.
_HASHES_PER_ROW = 8


def require_columns(df: DataFrame, *names: str, what: str = "The table") -> DataFrame:
    """Return `df`, or raise a ValueError listing the missing and available columns."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"{what} lacks {', '.join(missing_cols)}; its columns are {df.columns}"
        )
    return df


def complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None, blank_is_missing: bool = False
) -> DataFrame:
    """Drop rows with null or NaN in `columns` (default: all). Zeros and duplicates are kept."""
    fields = [df.schema[name] for name in columns or df.columns]
    return df.where(all_present(fields, blank_is_missing))


def with_datetime(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Add a `datetime` timestamp column from the epoch milliseconds in `time_col`."""
    return require_columns(df, time_col).withColumn(
        "datetime", timestamp_millis(time_col)
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row by `order`.

    Spark applies the limit before the shuffle, so each task emits at most one row per key.
    """
    # Keys are listed coarse to fine. Reverse them, as sorting is fastest on a selective first key.
    rank = row_number().over(Window.partitionBy(*reversed(keys)).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire last row by `order`."""
    return keep_first_per_key(df, keys, [desc(name) for name in order])


def drop_earlier_copies(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `last_per_key`, for large, cheap-to-rescan tables with few duplicates.

    Shuffles only the key hashes, and then the rows whose hash occurs more than once. Falls back to
    a full shuffle if there are too many duplicate hashes to broadcast.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    if not (n_duplicate_hashes := duplicate_hashes.count()):
        return df
    if n_duplicate_hashes > _HASHES_PER_ROW * get_setting(
        df.sparkSession, BROADCAST_ROWS_KEY
    ):
        return last_per_key(df, keys, order)
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes), "_hash", how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(last_per_key(duplicates_df, keys, order)).drop("_hash")


def audit_numeric_text(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Count missing, numeric and invalid values per series and string column.

    Also reports whether the column is convertible, and its first invalid value.
    """

    def profile_column(name: str) -> Column:
        is_invalid = ~is_blank(name) & ~is_decimal(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(is_blank(name)).alias("n_missing"),
            count_if(is_decimal(name)).alias("n_numeric"),
            count_if(is_invalid).alias("n_bad"),
            (count_if(is_invalid) == 0).alias("convertible"),
            min_by(name, when(is_invalid, struct(*order))).alias("first_bad"),
        )

    audit_df = df.groupBy(*keys).agg(
        array(*map(profile_column, columns)).alias("_findings")
    )
    return audit_df.select(*keys, inline("_findings"))


def find_unconvertible_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per series and `column_name` that has a non-blank, non-decimal value."""
    invalid_col_names = [
        when(~is_blank(name) & ~is_decimal(name), name) for name in columns
    ]
    exploded_df = df.select(
        *keys, explode(array(*invalid_col_names)).alias("column_name")
    )
    return exploded_df.where("column_name is not null").distinct()


def clean_numeric_text(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    unconvertible_df: DataFrame | None = None,
) -> DataFrame:
    """Cast string columns to double, all or nothing per series, and drop incomplete rows.

    A single invalid value, even in a dropped row, makes the column unreliable for that series. The
    column is then set to null and the original strings are kept in `<column>_text`. Pass
    `unconvertible_df` to reuse an existing result of `find_unconvertible_columns`.
    """
    if unconvertible_df is None:
        unconvertible_df = find_unconvertible_columns(df, keys, columns)
    lookup_df = unconvertible_df.groupBy(*keys).agg(
        collect_set("column_name").alias("_text")
    )
    is_unconvertible = {
        name: coalesce(array_contains("_text", name), lit(False)) for name in columns
    }
    numeric_cols = {
        name: when(~is_unconvertible[name], col(name).try_cast("double"))
        for name in columns
    }
    text_cols = {
        f"{name}_text": when(is_unconvertible[name], col(name)) for name in columns
    }
    complete_df = complete_rows(complete_rows(df), columns, blank_is_missing=True)
    return (
        lookup_join(complete_df, lookup_df, keys, "left")
        .withColumns(numeric_cols | text_cols)
        .drop("_text")
    )


def clean_series(
    df: DataFrame, keys: Sequence[str], time_col: str = "start_time"
) -> DataFrame:
    """Drop incomplete rows from a raw source and cast all non-key string columns to double.

    A column that is unconvertible for a series (see `clean_numeric_text`) is null in that series.
    `time_col` (epoch milliseconds) is renamed to `start_time`, replacing any column of that name.
    """
    require_columns(df, *keys, time_col)
    if time_col != "start_time":
        df = df.drop("start_time").withColumnRenamed(time_col, "start_time")
    keyed_df = complete_rows(df, keys, blank_is_missing=True)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if string_cols:
        return clean_numeric_text(keyed_df, keys, string_cols).select(*df.columns)
    return complete_rows(keyed_df)


def fill_forward(
    df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, and count each row's filled values in `n_filled`."""
    prev_cols = {name: f"_known_{name}" for name in columns}
    with_prev_df = timeline.running(
        df, **{prev_cols[name]: previous_value(name) for name in columns}
    )
    fill_flags = [
        (isnull(name) & isnotnull(prev_cols[name])).cast("int") for name in columns
    ]
    filled_cols = {name: coalesce(name, prev_cols[name]) for name in columns}
    return with_prev_df.withColumns(filled_cols | {"n_filled": sum(fill_flags)}).drop(
        *prev_cols.values()
    )
