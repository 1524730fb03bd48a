"""Skew-tolerant joins against a lookup table that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from wickline.functions.times import TIME_ORDER
from wickline.functions.values import quoted
from wickline.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_ROWS_KEY,
    materialize,
    get_setting,
)

_SAMPLES_PER_SALT = 16
# Limits the size of the hot key broadcast. Any key beyond the limit has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = TIME_ORDER,
    row_weight: str = "1",
) -> DataFrame:
    """Run an inner, left, semi or anti join, keeping the columns of `df` first.

    `lookup_df` is broadcast if it has at most `spark.wickline.broadcastRows` rows, with each row
    weighted by the SQL expression `row_weight` to account for wide rows. Otherwise this falls back
    to `salted_join`.
    """
    materialized_lookup = materialize(lookup_df)
    keys = list(keys)
    weighted_count = materialized_lookup.selectExpr(
        f"nvl(sum({row_weight}), 0)"
    ).first()[0]
    if weighted_count <= get_setting(df.sparkSession, BROADCAST_ROWS_KEY):
        joined = df.join(broadcast(materialized_lookup), keys, how)
    else:
        joined = salted_join(df, materialized_lookup, keys, how, spread_by)
    return joined.select(*map(quoted, dict.fromkeys([*df.columns, *joined.columns])))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts hot keys to avoid skew. `df` is read twice.

    The rows of each hot key are distributed over several tasks, and its row in `lookup_df` is
    replicated to each. The salt is a hash of the `spread_by` columns and the source partition ID,
    so duplicate rows are distributed too, and a retried task assigns the same salts.
    """
    sample_interval = max(
        1, get_setting(df.sparkSession, BLOCK_ROWS_KEY) // _SAMPLES_PER_SALT
    )
    hot_keys = materialize(
        df.sample(1 / sample_interval, seed=0)
        .groupBy(*keys)
        .agg(expr(f"int(1 + count(*) div {_SAMPLES_PER_SALT}) as _salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.join(broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    n_salts = expr("nvl(_salts, 1)")
    hash_columns = [name for name in spread_by if name in df.columns]
    salted_df = add_salt(df, pmod(F.hash(spark_partition_id(), *hash_columns), n_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
