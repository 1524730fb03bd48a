"""Small synthetic corpora with the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wickline.session import create_small_df

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score n_hits secrets overlap probability selected size shard slot lang_pred margin kept"
    " component_id n_shingles digest row item salt key level_0 topic n_tokens document copy a.b"
).split()


def prose(n_words: int, seed: int) -> str:
    """Generate text from random words, so that n-grams are unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstvaeiou", k=5)) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with new words containing `tag`."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{tag}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame that includes `CONFLICTING_COLUMNS`. IDs default to 0, 1, ..."""
    values = {"doc_id": ids or range(len(texts)), "text": texts}
    values |= {
        name: ["x"] * len(texts) for name in ("lang", "source", *CONFLICTING_COLUMNS)
    } | columns
    schema = ", ".join(
        f"`{name}` {'long' if name == 'doc_id' else 'string'}" for name in values
    )
    rows = [dict(zip(values, row)) for row in zip(*values.values(), strict=True)]
    return create_small_df(spark, rows, schema).repartition(2)


def inject_invalid_utf8(df: DataFrame, column: str = "text") -> DataFrame:
    """Replace each '~' with an invalid UTF-8 byte to simulate corrupt crawl data."""
    return df.withColumn(column, expr(f"replace({column}, '~', string(x'FF'))"))


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group when grouping by `keys`."""
    return df.groupBy(*keys).count().selectExpr("nvl(max(count), 0)").first()[0]


def has_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> bool:
    """Return whether both inputs contain the same rows, ignoring order but counting duplicates."""
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))
