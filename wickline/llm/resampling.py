"""Select documents similar to a target corpus by importance resampling (DSIR, Xie et al., 2023).

Both corpora are reduced to hashed word n-gram counts. A document's weight is the log likelihood
ratio of its n-grams under the target distribution versus the source distribution. Adding Gumbel
noise and taking the top scores then samples without replacement in proportion to that ratio.

Logs are stored as integer thousandths, so sums do not depend on evaluation order. The texts are
scanned twice and never decoded, and only the bucket counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    count,
    desc,
    floor,
    isnotnull,
    lit,
    log,
    nvl,
    percentile_approx,
    sha2,
    substring,
    when,
)

from wickline.llm.ranking import numbered
from wickline.llm.rows import unwrap_row, wrap_row
from wickline.llm.tasks import Rows, map_rows, make_row_udf, text_bytes
from wickline.llm.words import split_alphanumeric
from wickline.session import run_concurrently, materialize

UNITS_PER_NAT = 1000

_MAX_BUCKETS = 2**22
_QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of 1 to `longest` words, hashed with CRC-32 into `n_buckets` buckets."""

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"Features need a word or more, and 1 to {_MAX_BUCKETS} buckets"
            )

    def buckets(self, words: Sequence[bytes]) -> list[int]:
        """Return the bucket of every n-gram. Each checksum seeds that of the (n+1)-gram."""
        n_buckets, checksums = self.n_buckets, list(map(crc32, words))
        bucket_ids = [checksum % n_buckets for checksum in checksums]
        prefixed_words = [b" " + word for word in words] if self.longest > 1 else []
        for size in range(1, self.longest):
            checksums = list(map(crc32, prefixed_words[size:], checksums))
            bucket_ids += [checksum % n_buckets for checksum in checksums]
        return bucket_ids

    def counts(self, docs: DataFrame) -> Counter[int]:
        """Count the features in each bucket across all documents."""

        def count_buckets(rows: Rows) -> Iterator[tuple[int, int]]:
            bucket_counts: Counter[int] = Counter()
            for (text,) in rows:
                bucket_counts.update(self.buckets(split_alphanumeric(text)))
            yield from bucket_counts.items()

        partial_counts_df = map_rows(
            docs.select(text_bytes()), count_buckets, "bucket int, n long"
        )
        return Counter(dict(partial_counts_df.groupBy("bucket").sum("n").collect()))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (`gains`) of target frequency to source corpus frequency."""

    features: Features
    gains: tuple[int, ...]


def fit_importance(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit an importance model on the full `text` of both DataFrames, with add-one smoothing.

    Null texts have no features, duplicate rows are each counted, and an empty DataFrame gives a
    uniform distribution.
    """
    source_counts, target_counts = run_concurrently(
        docs.sparkSession, features.counts, [docs, target]
    )
    n_source, n_target = (
        float(counts.total() + features.n_buckets)
        for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * n_source
        / ((source_counts[bucket] + 1) * n_target)
        for bucket in range(features.n_buckets)
    )
    return ImportanceModel(
        features, tuple(math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def add_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of the log ratios over the full `text`.

    All three are 0 for null or empty text. All rows are preserved in order, including duplicates,
    and empty input produces empty output. Existing columns with these names are replaced.
    """
    features = model.features
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(model.gains)

    def make_weight_fn() -> Callable[[bytes], tuple[int, int, int]]:
        gains = broadcast_gains.value

        def compute_weight(text: bytes) -> tuple[int, int, int]:
            words = split_alphanumeric(text)
            buckets = features.buckets(words)
            return len(words), len(buckets), sum([gains[bucket] for bucket in buckets])

        return compute_weight

    stats = make_row_udf(make_weight_fn, "n_words long, n_features long, weight long")(
        text_bytes()
    )
    return docs.withColumns(
        {name: stats[name] for name in ("n_words", "n_features", "weight")}
    )


def sample_by_weight(
    weighted_df: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add `score` (`weight` plus Gumbel noise) and `rank` (1-based if sampled, otherwise null).

    Among rows with `n_words` of at least `least_words`, the top `percent` by score are sampled,
    with the sample size rounded down. Only rows near or above the cutoff score are sorted.

    The noise depends only on `seed` and `doc_id`, with a null id treated as an empty string. Ties
    are broken by ascending id, nulls last. Duplicate rows each get their own rank, and rows with a
    null weight are never sampled. Empty input produces empty output. Existing `score` and `rank`
    columns are replaced, and all other columns pass through.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    score = col("weight") + _gumbel_noise(seed)
    is_eligible = nvl((col("n_words") >= least_words) & isnotnull("weight"), lit(False))
    scored_df = materialize(
        wrap_row(
            weighted_df, "doc_id", score.alias("score"), is_eligible.alias("eligible")
        )
    )

    cutoff_quantile = max(0.0, 1 - percent / 100 - 4 / _QUANTILE_ACCURACY)
    cutoff = percentile_approx("score", cutoff_quantile, _QUANTILE_ACCURACY)
    n_eligible, min_score = (
        scored_df.where("eligible").select(count("*"), cutoff).first()
    )
    is_candidate = col("eligible") & (col("score") >= (min_score or 0))
    ranked_df = numbered(
        scored_df.where(is_candidate), [desc("score"), asc_nulls_last("doc_id")], "rank"
    )
    combined_df = ranked_df.unionByName(
        scored_df.where(~is_candidate), allowMissingColumns=True
    )
    rank = when(col("rank") <= percent * n_eligible // 100, col("rank"))
    return unwrap_row(combined_df, score=col("score"), rank=rank)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    percent: int = 10,
    least_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the full sampled rows, plus the columns from `add_weights` and `sample_by_weight`."""
    weighted_df = add_weights(docs, fit_importance(docs, target, features))
    return sample_by_weight(weighted_df, percent, least_words, seed).where(
        "rank is not null"
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat(lit(f"{seed}:"), nvl(col("doc_id").cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("long") + 0.5
    ) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))
