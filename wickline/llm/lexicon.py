"""A weighted lexicon of abusive terms, matched against normalized text with Aho-Corasick."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import ahocorasick

from wickline.llm.words import split_alphanumeric

# Invisible characters that can be used to split a word.
INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
# Cyrillic, Greek and phonetic letters that look like ASCII letters.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("ɑɡı", "agi")),
    **dict.fromkeys(INVISIBLE_CHARS, ""),
}
# Leetspeak substitutions. The digit 1 can stand for either "i" or "l".
LEET_TABLE = bytes.maketrans(b"0134578@$!", b"oieastbasi")
LEET_TABLE_WITH_L = bytes.maketrans(b"0134578@$!", b"oleastbasi")

# Common English insults, for use before labeled data exists. A trailing `*` matches any suffix.
INSULTS = {
    **dict.fromkeys(
        ["asshole*", "bastard*", "bitch*", "cretin*", "dickhead*", "dumbass*"], 1.0
    ),
    **dict.fromkeys(
        ["fuck*", "idiot*", "imbecile*", "kill yourself", "moron*", "scumbag*"], 1.0
    ),
    **dict.fromkeys(
        ["dumb", "go to hell", "jerk", "loser*", "scum", "shut up", "stupid"], 0.6
    ),
}
# Harmless phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "losers bracket",
    "pond scum",
    "soap scum",
)

# Smoothing term added to the word count, so one hit cannot give a very short text an extreme score.
_PRIOR_WORDS = 50

_HOMOGLYPH_PATTERN = re.compile(f"[ɑɡıΑ-ԯ{INVISIBLE_CHARS}]")
_ACCENT_PATTERN = re.compile("[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff]+")
_LEET_PATTERN = re.compile(rb"[0134578@$!]+")
_DIGIT_ONE_IN_WORD_PATTERN = re.compile(r"1(?:(?<=[^\W\d]1)|(?=[0-9@$!]{0,3}[^\W\d]))")


def fold(text: str | None, substitutes: bytes = LEET_TABLE) -> str:
    """Normalize case, homoglyphs and leetspeak, leaving one space before and after each word."""
    normalized = unicodedata.normalize("NFKC", text or "")
    latinized = _HOMOGLYPH_PATTERN.sub(_replace_homoglyph, normalized).lower().encode()
    decoded = _LEET_PATTERN.sub(partial(_decode_leet, substitutes), latinized)
    return b" ".join([b"", *split_alphanumeric(decoded), b""]).decode()


def normalized_variants(text: str | None) -> list[str]:
    """Return the folded text and, where applicable, variants without accents or with 1 as "l"."""
    spellings = dict.fromkeys([text or "", unaccented(text or "")])
    variants = list(map(fold, spellings))
    if _DIGIT_ONE_IN_WORD_PATTERN.search(text or ""):
        variants += [fold(spelling, LEET_TABLE_WITH_L) for spelling in spellings]
    return variants


def unaccented(text: str) -> str:
    """Strip accents and other combining diacritical marks."""
    return (
        text
        if text.isascii()
        else _ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", text))
    )


def _replace_homoglyph(match: re.Match[str]) -> str:
    return HOMOGLYPHS.get(match[0], HOMOGLYPHS.get(match[0].lower(), match[0]))


def _decode_leet(substitutes: bytes, run: re.Match[bytes]) -> bytes:
    """Decode leetspeak adjacent to a letter, skipping numbers and punctuation around a word."""
    text, (start, end) = run.string, run.span()
    after_letter = text[max(start - 1, 0) : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if after_letter and before_letter:
        return run[0].translate(substitutes)
    if after_letter:
        return run[0].rstrip(b"!@").translate(substitutes) + b" "
    if before_letter:
        return b" " + run[0].lstrip(b"!").translate(substitutes)
    return run[0]


def build_matcher(
    terms: Iterable[str], exceptions: Iterable[str] = ()
) -> Callable[[str], list[tuple]]:
    """Build a function that returns (start, term) hits in folded text, outside exception phrases.

    Hits with the same start offset are ordered from shortest to longest.
    """
    automaton = ahocorasick.Automaton()
    for entry, term in [
        *((term, term) for term in terms),
        *((phrase, None) for phrase in exceptions),
    ]:
        pattern = fold(entry).rstrip() if entry.endswith("*") else fold(entry)
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), term))
    automaton.make_automaton()

    def find_hits(folded: str) -> list[tuple]:
        matches = automaton.iter(folded) if len(automaton) else ()
        hits, exception_span = [], (0, -1)
        for end, (length, term) in matches:
            start = end - length + 1
            if term is None:
                exception_span = (
                    min(start, exception_span[0]) if end == exception_span[1] else start
                ), end
                while hits and hits[-1][0] >= start:
                    hits.pop()
            elif end != exception_span[1] or start < exception_span[0]:
                hits.append((start, term))
        return hits

    return find_hits


def _index_hits_by_word(
    folded: str, hits: Iterable[tuple]
) -> Iterator[tuple[int, str]]:
    """Convert hit offsets to word indices, which are the same across all normalized variants."""
    word_index = prev_start = 0
    for start, term in sorted(hits):
        word_index = word_index + folded.count(" ", prev_start, start)
        prev_start = start
        yield word_index, term


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and logistic parameters for toxicity scoring.

    A term is a word or phrase; a trailing `*` matches any suffix. A text's evidence is the square
    root of its total hit weight per word, and its score is the logistic function of
    `bias` + `slope` * evidence.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    bias: float = -5.0
    slope: float = 70.0

    def weigher(self) -> Callable[..., tuple[float, int]]:
        """Build a function that maps a text's `normalized_variants` to its evidence and hit count.

        Each word is counted once, using its longest matching term across all variants.
        """
        find_hits = build_matcher(
            self.weights, [*self.exceptions, *map(unaccented, self.exceptions)]
        )

        def compute_evidence(*variants: str) -> tuple[float, int]:
            hits = (
                hit
                for variant in variants
                for hit in _index_hits_by_word(variant, find_hits(variant))
            )
            terms = dict(
                sorted(hits, key=lambda hit: (hit[0], len(hit[1].rstrip("*"))))
            ).values()
            total_weight = sum(self.weights[term] for term in terms)
            return math.sqrt(
                total_weight / (variants[0].count(" ") - 1 + _PRIOR_WORDS)
            ), len(terms)

        return compute_evidence

    def score(self, evidence: float) -> float:
        """Return the estimated probability that a text with this evidence is toxic."""
        return (1 + math.tanh((self.bias + self.slope * evidence) / 2)) / 2
