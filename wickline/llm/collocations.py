"""Collocation mining from the merged n-gram stripes of a corpus.

The stripes provide all the required statistics. A stripe's extensions are the candidate phrases,
its total is the frequency of a subphrase, and its most frequent extension determines whether a
longer phrase subsumes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from wickline.llm.ranking import add_row_number_by_key
from wickline.llm.stripes import build_merged_stripes
from wickline.operators.lookup import lookup_join
from wickline.session import materialize
from wickline.sources.scratch import ScratchDirectory

MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for selecting candidate phrases.

    Candidates have 2 to `longest` words and occur at least `least_count` times. A candidate is
    dropped if a longer one containing it accounts for at least `subsuming_percent` percent of its
    occurrences.
    """

    longest: int = 3
    least_count: int = 10
    subsuming_percent: int = 50

    def __post_init__(self) -> None:
        if self.longest < 2 or self.least_count < 1:
            raise ValueError(
                "A phrase needs two words or more, and must occur at least once"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    max_per_language: int | None = None,
    words_per_task: int = 2**19,
) -> DataFrame:
    """Return ranked collocations for each `lang`, optionally only the top `max_per_language`.

    Each `text` is read in full, lowercased (ASCII only), split into segments at punctuation and
    line breaks, and tokenized on spaces and tabs. Phrases never cross a segment boundary, and their
    occurrences may overlap. `words_per_task` controls task size and does not affect the result.

    The output has `lang`, `rank` (1-based), `phrase`, its count `a`, the counts `l` and `r` of the
    two subphrases at its lowest-scoring split, the language's word count `n`, and that split's
    `cohesion_score` as `score`. If splits tie, the first is used. Phrases are ranked by descending
    score, then descending count, then byte order.

    Null text is treated as empty and a null language as `und`. Invalid UTF-8 bytes are treated as
    replacement characters. Duplicate rows are counted each time and other columns are ignored. The
    result is empty if the input is empty or has no frequent phrases.
    """
    with ScratchDirectory(docs.sparkSession, "collocations") as scratch:
        stripes = build_merged_stripes(
            docs, config.longest, config.least_count, words_per_task, scratch
        )
        totals = scratch.keep(
            stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
        )
        candidates = scratch.keep(_drop_subsumed(stripes, config.subsuming_percent))
        scored = scratch.keep(_score_weakest_split(candidates, totals, scratch))
        ranked = add_row_number_by_key(
            scored, "lang", [desc("score"), desc("a"), "phrase"], "rank"
        )
        if max_per_language is not None:
            ranked = ranked.where(col("rank") <= max_per_language)
        word_counts = totals.where("prefix = ''").selectExpr("lang", "total as n")
        joined = lookup_join(ranked, word_counts, ["lang"], "inner", spread_by=["rank"])
        return materialize(
            joined.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def cohesion_score(phrase_count: str, left_count: str, right_count: str) -> Column:
    """Compute (phrase / left) * (phrase / right) in integer millionths, using exact arithmetic."""
    phrase_count, left_count, right_count = (
        f"cast({name} as decimal(19))"
        for name in (phrase_count, left_count, right_count)
    )
    return expr(
        f"({MAX_SCORE} * {phrase_count} * {phrase_count}) div ({left_count} * {right_count})"
    )


def _drop_subsumed(stripes: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the candidates not subsumed by a longer phrase, with their count `a`.

    Only one-word extensions need checking, since no phrase containing a candidate is more frequent
    than the best of those. The best right extension is the maximum of the candidate's own stripe,
    and the best left extension is the maximum over the extensions that end in the candidate.
    """
    candidates = (
        stripes.where("prefix != ''")
        .selectExpr("lang", "prefix", "explode(extensions) as (word, a)")
        .selectExpr("lang", "prefix || ' ' || word as phrase", "a")
    )
    right_extensions = stripes.selectExpr(
        "lang", "prefix as phrase", "array_max(map_values(extensions)) as longer"
    )
    left_extensions = candidates.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1)", "a"
    )
    extensions = right_extensions.union(left_extensions).where(
        "contains(phrase, ' ') and longer is not null"
    )
    return (
        candidates.unionByName(extensions, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
        .where(f"longer is null or 100 * longer < {threshold_percent} * a")
        .drop("longer")
    )


def _score_weakest_split(
    candidates: DataFrame, totals: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "size(split(phrase, ' ')) as n_words"
    ).selectExpr("*", "explode(sequence(1, n_words - 1)) as cut")

    def add_subphrase_count(
        df: DataFrame, output_col: str, n_words_expr: str
    ) -> DataFrame:
        subphrases = df.withColumn(
            "prefix", expr(f"substring_index(phrase, ' ', {n_words_expr})")
        )
        joined = lookup_join(
            subphrases, totals, ["lang", "prefix"], "inner", ["phrase"]
        )
        return joined.withColumnRenamed("total", output_col).drop("prefix")

    split_counts = add_subphrase_count(
        scratch.keep(add_subphrase_count(splits, "l", "cut")), "r", "cut - n_words"
    )
    scored_split = struct(cohesion_score("a", "l", "r").alias("score"), "cut", "l", "r")
    weakest = split_counts.groupBy("lang", "phrase", "a").agg(
        F.min(scored_split).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )
