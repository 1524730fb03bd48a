"""Test term matching against a naive search, and lexicon learning against held-out labels.

The insults here are made up for the tests, and deliberately misspelled.
"""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import inject_invalid_utf8, documents, prose
from wickline.llm import toxicity
from wickline.llm.lexicon import Lexicon, fold, build_matcher, normalized_variants
from wickline.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, score_toxicity
from wickline.session import create_small_df

PHRASES = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    " ".join
)


def score(text, lexicon=Lexicon()):
    return lexicon.score(lexicon.weigher()(*normalized_variants(text))[0])


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "id!o7",
        "іdіоt",
        "id\N{ZERO WIDTH SPACE}iot",
        "ıdıot",
        "ｉdiot",
        "ΙDΙΟΤ",
    ],
)
def test_obfuscated_spellings_are_normalized(disguise):
    assert fold(f"You, {disguise}.") == " you idiot "


def test_digit_one_matches_both_i_and_l():
    weigher = Lexicon().weigher()
    expected = weigher(*normalized_variants("idiot loser imbecile moron"))
    assert (
        weigher(*normalized_variants("1d10t 105er imbeci1e moron")) == expected
        and expected[1] == 4
    )
    assert (
        score("105er") == score("loser")
        and len(normalized_variants("page 1 of 11")) == 1
    )


def test_numbers_and_accents_are_preserved():
    assert fold("455 cafés, 10:30") == " 455 cafés 10 30 "


def test_accented_terms_match_exactly_once():
    weigher = Lexicon(exceptions=("idiot savànt",)).weigher()
    assert weigher(
        *normalized_variants("you ídiot, q\u0301 m\u0336o\u0336ron and jerk")
    ) == weigher(*normalized_variants("you idiot, q moron and jerk"))
    assert weigher(*normalized_variants("an idiot savànt"))[1] == 0


def test_exceptions_suppress_only_matches_within_their_span():
    assert score("Pond scum is a knee-jerk worry.") == score("") < 0.01
    assert Lexicon().weigher()(fold("pond scum, you scum, an oxymoron, morons"))[1] == 2


def test_match_scores_lower_in_longer_text():
    assert (
        score("you idiot")
        > THRESHOLD
        > score("you idiot " + prose(2000, 0))
        > score("")
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(PHRASES, max_size=4),
    st.sets(PHRASES, max_size=3),
    st.sets(PHRASES, max_size=2),
)
def test_automaton_matches_naive_search(parts, terms, exceptions):
    text = fold(" ".join(parts))

    def find_spans(phrase):
        return [
            (i, i + len(phrase))
            for i in range(len(text))
            if text.startswith(f" {phrase} ", i)
        ]

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    expected = [
        (start, term)
        for term in terms
        for start, end in find_spans(term)
        if not any(
            span_start <= start and end <= span_end
            for span_start, span_end in exception_spans
        )
    ]
    assert sorted(build_matcher(terms, exceptions)(text)) == sorted(expected)


def test_stems_and_exceptions_are_learned_despite_duplicates(session):
    rng = random.Random(0)

    def generate_insults():
        return " ".join(
            "zork" + "".join(rng.choices("aeioulmn", k=3)) for _ in range(3)
        )

    toxic = [
        f"{prose(80, n)} {generate_insults()}" + " wazzock" * (n < 12)
        for n in range(20)
    ]
    toxic += [f"{prose(80, 20)} {generate_insults()}"] * 30
    clean = [prose(80, 100 + n) + " zorkshire" * (n < 4) for n in range(100)] + [
        None,
        "",
    ]
    labels = [{"doc_id": n, "toxic": int(n < 50)} for n in range(152)]
    labels += [{"doc_id": 3}, {"toxic": 1}]
    lexicon = learn_lexicon(
        documents(session, toxic + clean),
        create_small_df(session, labels, "doc_id long, toxic int"),
    )
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"zork*", "wazzock"}
    assert "zorkshire" in lexicon.exceptions
    assert score(f"{prose(80, 999)} Z0RKxyz zorkqq", lexicon) > THRESHOLD
    assert score(prose(80, 20) + " zorkshire", lexicon) < 0.1


def build_reference_lexicon(toxic, clean):
    """Return the expected term weights by recursively pruning the full prefix tree."""
    counts = [
        Counter(w for text in texts for w in set(text.split()))
        for texts in (toxic, clean)
    ]
    odds = counts[0].total() / counts[1].total()

    def select_terms(term, words, child_terms):
        n_toxic, n_clean = (
            sum(label_counts[word] for word in words) for label_counts in counts
        )
        if n_toxic < 2 or n_toxic < 6 * odds * n_clean:
            return child_terms
        expected_clean = (n_toxic + n_clean) / (1 + odds)
        gain = (
            n_toxic * math.log(n_toxic / odds / expected_clean)
            + n_clean * math.log(max(n_clean, 1) / expected_clean)
            - 9
        )
        is_better = gain > sum(entry[0] for entry in child_terms.values()) + 4.5 * bool(
            child_terms
        )
        return (
            {term: (gain, max(0, 1 - odds * (n_clean + 1) / n_toxic))}
            if is_better
            else child_terms
        )

    def prune_subtree(stem, words):
        longer_words = [word for word in words if word != stem]
        selected = select_terms(stem, [stem], {})
        for prefix in {word[: len(stem) + 1] for word in longer_words}:
            selected |= prune_subtree(
                prefix, [word for word in longer_words if word.startswith(prefix)]
            )
        return (
            select_terms(f"{stem}*", longer_words, selected)
            if 3 <= len(stem) <= 12
            else selected
        )

    return {
        term: weight
        for term, (_, weight) in prune_subtree("", {*counts[0], *counts[1]}).items()
    }


def test_learning_and_scoring_600_toxic_words_matches_reference(session, monkeypatch):
    rng = random.Random(1)
    insults = [f"{word}x{word}" for word in prose(600, -1).split()]
    toxic = [f"{prose(30, n)} {' '.join(rng.sample(insults, 30))}" for n in range(300)]
    texts = toxic + [prose(100, n) for n in range(300, 900)]
    docs = documents(session, texts)
    rows = [{"doc_id": n, "toxic": int(n < 300)} for n in range(900)]
    labels_df = create_small_df(session, rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels_df, Lexicon({}, ()))
    assert lexicon.weights == pytest.approx(build_reference_lexicon(toxic, texts[300:]))
    assert lexicon.weigher()(fold(" ".join(insults)))[1] > 590

    for row in score_toxicity(docs, lexicon).collect():
        words = [word for word in row.text.split() if word not in lexicon.exceptions]
        terms = [
            term
            for word in words
            for term in (word, *{f"{word[:n]}*" for n in range(13)})
        ]
        weight = sum(lexicon.weights.get(term, 0) for term in terms)
        logit = lexicon.bias + lexicon.slope * math.sqrt(
            weight / (len(row.text.split()) + 50)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
        assert (row.score >= THRESHOLD) == (row.doc_id < 300)
    monkeypatch.setattr(toxicity, "MOST_ENTRIES", 500)
    with pytest.raises(ValueError, match="too large"):
        learn_lexicon(docs, labels_df)


def test_edge_case_rows_are_scored_and_retained_rows_are_unchanged(session):
    texts = [
        None,
        "",
        "you moron",
        "you moron",
        prose(30_000, 0) + " idiot" * 600,
        "fine",
    ]
    docs = documents(session, texts, [None, 1, 2, 2, 3, 4])
    scored_df = score_toxicity(docs)
    assert scored_df.columns == docs.columns
    assert [row.n_hits for row in scored_df.orderBy("doc_id").collect()] == [
        0,
        0,
        1,
        1,
        600,
        0,
    ]
    clean_rows = drop_toxic(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, row.score) for row in clean_rows] == [
        (None, "x"),
        (1, "x"),
        (4, "x"),
    ]


def test_empty_training_set_returns_base_lexicon(session):
    empty_df = documents(session, [])
    assert (
        learn_lexicon(empty_df, create_small_df(session, [], "doc_id long, toxic int"))
        == Lexicon()
    )
    assert score_toxicity(empty_df).isEmpty()


def test_training_examples_are_deduplicated_by_id(session):
    def learn_from_ids(ids):
        texts = [prose(80, n) + " wazzock" * (n < 12) for n in ids]
        labels = [{"doc_id": n, "toxic": int(n < 12)} for n in ids]
        labels_df = create_small_df(session, labels, "doc_id long, toxic int")
        return learn_lexicon(documents(session, texts, ids), labels_df, per_label=100)

    lexicon = learn_from_ids(range(100))
    assert "wazzock" in lexicon.weights
    assert learn_from_ids([*range(100), *[0, 50] * 300]) == lexicon


def test_invalid_utf8_does_not_prevent_matching_other_words(session):
    docs = inject_invalid_utf8(documents(session, ["~ you moron ~", "fine ~"]))
    assert [row.doc_id for row in drop_toxic(docs).select("doc_id").collect()] == [1]
