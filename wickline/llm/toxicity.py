"""Score documents for toxicity with a weighted lexicon, and learn a lexicon from labeled data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    substring,
    xxhash64,
)

from wickline.llm.lexicon import Lexicon, normalized_variants
from wickline.llm.sketching import sketch
from wickline.llm.tasks import map_groups, make_row_udf, sanitize_utf8
from wickline.llm.words import hash_shingles
from wickline.sources.scratch import ScratchDirectory

THRESHOLD = 0.7
# Cap the lexicon size, because every task builds an automaton from the entire lexicon.
MOST_ENTRIES = 1_000_000

_STEM_LENGTHS = (3, 12)
# Minimum lift (toxic vs. clean frequency) and log-likelihood gain for a term to be selected.
_MIN_LIFT = 6.0
_TERM_PENALTY = 9.0
_NUM_MINHASH_KEYS = 3


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add `score` (0 to 1) and `n_hits` columns, computed solely from the full `text`.

    Null or empty text gets no hits and the minimum score, and invalid UTF-8 bytes are read as
    replacement characters. All rows are preserved, including duplicates, empty input yields empty
    output, and existing columns with these names are overwritten.
    """
    toxicity = _toxicity_column(lexicon)
    return docs.withColumns({"score": toxicity["score"], "n_hits": toxicity["n_hits"]})


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return documents that score below `threshold`, unchanged. Null and empty texts are kept."""
    return docs.where(_toxicity_column(lexicon)["score"] < threshold)


def _toxicity_column(lexicon: Lexicon) -> Column:
    def make_scorer() -> Callable[[str | None], tuple[float, int]]:
        compute_evidence = lexicon.weigher()

        def score_text(text: str | None) -> tuple[float, int]:
            evidence, n_hits = compute_evidence(*normalized_variants(text))
            return lexicon.score(evidence), n_hits

        return score_text

    return make_row_udf(make_scorer, "score double, n_hits long")(sanitize_utf8())


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, base: Lexicon = Lexicon(), per_label: int = 8000
) -> Lexicon:
    """Extend `base` with words and stems that predict toxicity, and calibrate its score.

    `labels` must have `doc_id` and `toxic` (0 or 1; other rows are ignored). At most `per_label`
    documents per label are sampled by ID hash, and near-duplicates in the sample count once. Benign
    words that start with a learned stem become exceptions. If either label has no examples, `base`
    is returned unchanged. All terms that meet the selection criteria are kept; ValueError is raised
    if there are more than `MOST_ENTRIES` terms or exceptions.

    Rows with the same ID are deduplicated into one example, which uses the minimum text and is
    toxic if any of its labels is.
    """
    with ScratchDirectory(docs.sparkSession, "lexicon") as scratch:
        labels = scratch.keep(_deduplicate_labels(labels))
        sample = scratch.keep(
            _drop_near_duplicates(scratch.keep(_sample(docs, labels, per_label)))
        )
        word_counts = scratch.keep(_count_document_frequencies(sample))
        n_toxic, n_clean = word_counts.selectExpr("sum(toxic)", "sum(clean)").first()
        if not n_toxic or not n_clean:
            return base
        prior_odds = n_toxic / n_clean
        terms = scratch.keep(_select_discriminative_terms(word_counts, prior_odds))
        weights = dict(_to_lexicon_entries(terms))
        allowlist = _to_lexicon_entries(
            _find_allowlist_words(word_counts, terms, prior_odds)
        )
        exceptions = (*base.exceptions, *(word for (word,) in allowlist))
        extended = replace(
            base, weights={**base.weights, **weights}, exceptions=exceptions
        )
        return _calibrate_lexicon(
            extended, sample, _compute_sampling_fractions(labels, per_label)
        )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id is not null and toxic in (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _compute_sampling_fractions(labels: DataFrame, per_label: int) -> np.ndarray:
    """Return the fractions of clean and toxic documents sampled under the `per_label` cap."""
    counts = labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    return per_label / np.maximum(list(counts), per_label)


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    def sample_ids(label: int) -> DataFrame:
        ids = labels.where(col("toxic") == label).select("doc_id")
        sampled_ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(per_label)
        return sampled_ids.withColumn("toxic", lit(label))

    def featurize(text: str | None) -> tuple:
        variants = normalized_variants(text)
        hashes = hash_shingles(variants[0].encode().split(), 3)
        return variants, (
            sketch(hashes, _NUM_MINHASH_KEYS).view(np.int64) if len(hashes) else []
        )

    featurize_udf = make_row_udf(
        lambda: featurize, "folded array<string>, keys array<long>"
    )
    texts = docs.select("doc_id", "text")
    return (
        texts.join(broadcast(sample_ids(0).union(sample_ids(1))), "doc_id")
        .select("doc_id", "toxic", featurize_udf(sanitize_utf8()).alias("text"))
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "toxic", "text.*")
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep documents that have the lowest ID for their label in all of their MinHash buckets.

    Otherwise, every rare word in a widely duplicated toxic document would appear to be toxic.
    """
    representative_ids = (
        sample.selectExpr("doc_id", "toxic", "posexplode(keys) as (bin, key)")
        .groupBy("toxic", "bin", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(col("count") >= _NUM_MINHASH_KEYS)
    )
    return sample.join(broadcast(representative_ids), "doc_id", "semi").select(
        "toxic", "folded"
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each word in any normalized variant."""
    words_expr = "flatten(transform(folded, reading -> split(trim(reading), ' ')))"
    return (
        sample.selectExpr("toxic", f"explode(array_distinct({words_expr})) as term")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), expr("count_if(toxic = 0) as clean"))
    )


def _stems() -> Column:
    """Return the stems (prefixes) of the `term` column, each with a trailing `*` wildcard."""
    min_length, max_length = _STEM_LENGTHS
    lengths_expr = (
        f"filter(sequence({min_length}, {max_length}), n -> n < length(term))"
    )
    return expr(f"transform({lengths_expr}, n -> left(term, n) || '*')")


def _select_discriminative_terms(
    word_counts: DataFrame, prior_odds: float
) -> DataFrame:
    """Select words and stems with their `weight`. Each root's prefix tree is pruned in one task."""
    toxic, clean = col("toxic"), col("clean")
    candidates = (
        word_counts.withColumn("term", explode(array_append(_stems(), col("term"))))
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where((toxic > 1) & (toxic >= _MIN_LIFT * prior_odds * clean))
        .withColumn("root", substring("term", 1, _STEM_LENGTHS[0]))
    )
    return map_groups(
        candidates,
        ["root"],
        lambda _, rows: _prune_terms(rows, prior_odds),
        "term string, weight double",
    )


def _prune_terms(
    candidates: Iterable[tuple], prior_odds: float
) -> list[tuple[str, float]]:
    """Select the set of terms that best separates the labels, with no term a stem of another.

    Candidates form a prefix tree, which is pruned bottom-up. Each term's log-likelihood gain must
    exceed its penalty. A stem replaces its descendants only if it beats their total gain by a
    margin, because a short stem also matches out-of-sample words. A term's weight is the fraction
    of its toxic hits not explained by its rate in clean text.
    """
    # "*" sorts before all letters, so in descending order a stem directly follows its descendants.
    selected: list[tuple[str, float, float]] = []
    for term, toxic, clean in sorted(candidates, reverse=True):
        expected = np.array([prior_odds, 1]) * (toxic + clean) / (1 + prior_odds)
        gain = [toxic, clean] @ np.log(
            np.maximum([toxic, clean], 1) / expected
        ) - _TERM_PENALTY
        start = len(selected)
        while (
            start
            and term.endswith("*")
            and selected[start - 1][0].startswith(term[:-1])
        ):
            start -= 1
        descendant_gains = [
            descendant_gain for _, _, descendant_gain in selected[start:]
        ]
        if gain > sum(descendant_gains) + _TERM_PENALTY / 2 * bool(descendant_gains):
            selected[start:] = [
                (term, max(0.0, 1 - prior_odds * (clean + 1) / toxic), gain)
            ]
    return [(term, weight) for term, weight, _ in selected]


def _find_allowlist_words(
    word_counts: DataFrame, terms: DataFrame, prior_odds: float
) -> DataFrame:
    """Find words that match a learned stem but are about as frequent in clean as in toxic text."""
    benign = word_counts.where(
        f"clean > 1 and toxic < {_MIN_LIFT / 2 * prior_odds} * clean"
    )
    stems = array_append(_stems(), concat("term", lit("*")))
    stemmed = benign.select(col("term").alias("word"), explode(stems).alias("term"))
    return stemmed.join(terms, "term", "semi").select("word")


def _to_lexicon_entries(df: DataFrame) -> list[tuple]:
    entries = sorted(map(tuple, df.limit(MOST_ENTRIES + 1).collect()))
    if len(entries) > MOST_ENTRIES:
        raise ValueError(
            f"A lexicon of over {MOST_ENTRIES} entries is too large; lower per_label"
        )
    return entries


def _calibrate_lexicon(
    lexicon: Lexicon, sample: DataFrame, sampling_fractions: np.ndarray
) -> Lexicon:
    """Fit the bias and slope by logistic regression, regularized toward their current values.

    Examples are reweighted to the true class proportions, which the per-label sample cap distorts.
    """

    def make_evidence_fn() -> Callable[[list[str]], tuple[float, int]]:
        compute_evidence = lexicon.weigher()
        return lambda variants: compute_evidence(*variants)

    scored = make_row_udf(make_evidence_fn, "evidence double, n_hits long")("folded")
    points = Counter(map(tuple, sample.select(scored["evidence"], "toxic").collect()))
    evidence, toxic, counts = np.array(
        [(*point, n) for point, n in sorted(points.items())]
    ).T
    counts *= (sampling_fractions.max() / sampling_fractions)[toxic.astype(int)]
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior = np.array([lexicon.bias, lexicon.slope])
    precision = np.array([1 / 2.0**2, 1 / 30.0**2])

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * toxic) * (features @ coefs))
        return counts @ log_loss + precision @ (coefs - prior) ** 2 / 2

    coefs = prior
    for _ in range(50):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (scores - toxic)) + precision * (
            coefs - prior
        )
        hessian = (features.T * counts * scores * (1 - scores)) @ features + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return replace(
        lexicon, bias=min(float(coefs[0]), 0.0), slope=max(float(coefs[1]), 0.0)
    )
