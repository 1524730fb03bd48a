"""Unsupervised topic assignment for mixing a corpus by topic. Uses Spark SQL only.

Documents and their keywords form a bipartite graph whose communities are the topics. They are found
by maximizing modularity over each side in turn (Barber, 2007): each document is assigned the topic
most overrepresented among its keywords, and each keyword the topic most overrepresented among its
documents. In later iterations, topics with more links between them than expected by chance are
merged. Keywords are not shared across languages, so each language gets its own topics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    pmod,
    size,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from wickline.llm.ranking import add_row_number_by_key
from wickline.operators.lookup import lookup_join
from wickline.sources.scratch import ScratchDirectory

GENERAL_TOPIC = "general"

_SLOTS_PER_KEYWORD = 4
_MIN_DOC_FREQUENCY = 3


def hashed_terms(words: Column, lang: Column) -> Column:
    """Hash a document's distinct words to integers, salted by language."""
    return array_distinct(transform(words, lambda word: F.hash(lang, word)))


class Keyword(NamedTuple):
    """A hashed term with its language hash, document frequency and hash table slot."""

    term: int
    lang: int
    n_docs: int
    slot: int


@dataclass(frozen=True)
class TopicModel:
    """A mapping from keywords to topic IDs, which are numbered per language."""

    numbers: Mapping[Keyword, int]
    n_slots: int

    def topic(self, terms: Column) -> Column:
        """Return the topic ID for `hashed_terms` as a string, or `general` without any keyword."""
        topic_ids = transform(
            array(self.slots(terms)), lambda slots: self.number(slots)
        )
        return coalesce(topic_ids[0].cast("string"), lit(GENERAL_TOPIC))

    def slots(self, terms: Column) -> Column:
        """Return the hash table slots of the keywords among a document's terms."""
        term_by_slot = self._by_slot(
            {keyword: keyword.term for keyword in self.numbers}, "int"
        )
        matched = F.filter(
            terms, lambda term: term_by_slot[pmod(term, self.n_slots)] == term
        )
        return transform(matched, lambda term: pmod(term, self.n_slots))

    def number(self, slots: Column) -> Column:
        """Return the ID of the topic most overrepresented in `slots`. Ties go to the lowest ID."""
        topic_totals, lang_totals = Counter(), Counter()
        for keyword, topic_id in self.numbers.items():
            topic_totals[keyword.lang, topic_id] += keyword.n_docs
            lang_totals[keyword.lang] += keyword.n_docs
        shares = {
            kw: topic_totals[kw.lang, t] / lang_totals[kw.lang]
            for kw, t in self.numbers.items()
        }
        share_by_slot = self._by_slot(shares, "double")
        topic_by_slot = self._by_slot(self.numbers, "int")

        def select_topic(topic_ids: Column) -> Column:
            def sort_key(topic_id: Column) -> Column:
                share = share_by_slot[
                    slots[array_position(topic_ids, topic_id).cast("int") - 1]
                ]
                cost = size(array_remove(topic_ids, topic_id)) + share * size(topic_ids)
                return struct(cost.alias("by"), topic_id.alias("number"))

            return array_min(transform(array_distinct(topic_ids), sort_key))["number"]

        return transform(
            array(transform(slots, lambda slot: topic_by_slot[slot])), select_topic
        )[0]

    def _by_slot(self, values: Mapping[Keyword, float], element_type: str) -> Column:
        """Build a lookup array indexed by slot, using one literal to keep the query plan small.

        Empty slots hold the sentinel `slot + 1`, which cannot equal any term that maps to the slot.
        """
        value_by_slot = {keyword.slot: value for keyword, value in values.items()}
        serialized = " ".join(
            str(value_by_slot.get(slot, slot + 1)) for slot in range(self.n_slots)
        )
        return split(lit(serialized), " ").cast(f"array<{element_type}>")


def learn_topics(
    docs: DataFrame,
    n_topics: int = 12,
    n_keywords: int = 1000,
    max_doc_fraction: float = 0.1,
    n_iterations: int = 6,
) -> TopicModel:
    """Fit up to `n_topics` per language from `lang` and `terms` (see `hashed_terms`) of all rows.

    Keywords are the terms with the highest document frequency, excluding those that occur in more
    than `max_doc_fraction` of their language's documents. The `n_keywords` budget is split across
    languages in proportion to the square root of their document counts. Only the keywords and their
    per-topic counts are collected to the driver, and `docs` is scanned three times.

    Null and empty texts, and all documents in a language without keywords, are assigned `general`.
    Null is treated as a separate language, duplicate rows are each counted, other columns are
    ignored, and empty input yields no topics.
    """
    n_slots = _SLOTS_PER_KEYWORD * n_keywords
    with ScratchDirectory(docs.sparkSession, "topics") as scratch:
        keywords = _select_keywords(
            scratch.keep(_find_candidate_terms(docs, max_doc_fraction)),
            n_keywords,
            n_slots,
        )
        model = TopicModel(
            {keyword: keyword.slot % n_topics for keyword in keywords}, n_slots
        )
        graph = scratch.keep(docs.select(model.slots(col("terms")).alias("slots")))
        for iteration in range(n_iterations if keywords else 0):
            assigned = graph.withColumn("number", model.number(col("slots")))
            edges = assigned.selectExpr("explode(slots) as slot", "number")
            counts = edges.groupBy("slot", "number").count().collect()
            model = TopicModel(
                _reassign_topics(keywords, counts, unite=2 * iteration >= n_iterations),
                n_slots,
            )
    return model


def _find_candidate_terms(docs: DataFrame, max_doc_fraction: float) -> DataFrame:
    """Filter terms by document frequency, given as `n_docs` out of the `n_texts` in each `lang`."""
    doc_terms = docs.select(xxhash64("lang").alias("lang"), "terms")
    lang_sizes = doc_terms.groupBy("lang").agg(count("*").alias("n_texts"))
    terms = doc_terms.select("lang", explode_outer("terms").alias("term")).where(
        "term is not null"
    )
    doc_frequencies = terms.groupBy("lang", "term").agg(count("*").alias("n_docs"))
    frequent = doc_frequencies.where(col("n_docs") >= _MIN_DOC_FREQUENCY)
    joined = lookup_join(frequent, lang_sizes, ["lang"], "inner", spread_by=["term"])
    return joined.where(col("n_docs") <= max_doc_fraction * col("n_texts"))


def _select_keywords(
    candidates: DataFrame, n_keywords: int, n_slots: int
) -> list[Keyword]:
    """Select the top-ranked terms as keywords. On a slot collision, keep the higher-ranked term."""
    ranked = add_row_number_by_key(candidates, "lang", [desc("n_docs"), "term"], "rank")
    top_terms = ranked.orderBy(col("rank") / sqrt("n_texts"), "lang").limit(n_keywords)
    by_slot: dict[int, Keyword] = {}
    for term, lang, n_docs in top_terms.select("term", "lang", "n_docs").collect():
        by_slot.setdefault(term % n_slots, Keyword(term, lang, n_docs, term % n_slots))
    return list(by_slot.values())


def _reassign_topics(
    keywords: Sequence[Keyword], edge_counts: Sequence[tuple], unite: bool
) -> dict:
    """Return each keyword's new topic ID, given document counts per (slot, topic) pair."""
    slots, topic_ids, n_docs = map(np.array, zip(*edge_counts))
    counts = np.zeros((slots.max() + 1, topic_ids.max() + 1))
    assignments = dict.fromkeys(keywords)
    counts[slots, topic_ids] = n_docs
    for lang in {keyword.lang for keyword in keywords}:
        lang_keywords = [keyword for keyword in keywords if keyword.lang == lang]
        observed = counts[[keyword.slot for keyword in lang_keywords]]
        residuals = (
            observed
            - np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        )
        best_topics = residuals.argmax(axis=1)
        while unite:
            topic_affinity = np.eye(residuals.shape[1])[best_topics].T @ residuals
            gains = np.triu(topic_affinity + topic_affinity.T, 1)
            if gains.max() < 1:
                break
            target, source = np.unravel_index(gains.argmax(), gains.shape)
            residuals[:, target] += residuals[:, source]
            residuals[:, source], best_topics[best_topics == source] = 0, target
        assignments |= zip(lang_keywords, best_topics.tolist())
    return assignments
