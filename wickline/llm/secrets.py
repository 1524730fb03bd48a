"""Detect credentials in text by regex and entropy, using only built-in Spark functions.

Each row is processed independently, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    nvl,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret with a Java regular expression.

    The secret is capture group `group`, which must end where the match ends. A match whose secret
    is shorter than `least_length` is dropped, but still consumes its characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are secrets if any `window` characters reach `least_bits` of entropy."""

    kind: str
    alphabet: str
    window: int
    least_bits: float

    def __post_init__(self) -> None:
        if not 1 <= self.window < 128:
            raise ValueError(f"A window holds 1 to 127 characters, not {self.window}")

    def candidates(self) -> SecretRule:
        """Return a rule matching maximal runs of at least `window` characters from the alphabet."""
        return SecretRule(self.kind, f"[{re.escape(self.alphabet)}]{{{self.window},}}")


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Each threshold is slightly below the mean entropy of a random window over the alphabet.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|redacted",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # alphabets and keyboard rows
    r"^[A-Z/_-]+$",  # uppercase words
    r"^(?:[/_-]*+[A-Z]?+[a-z]{2,}+[0-9]{0,4}+)++[/_0-9-]*+$",  # words, identifiers and paths
)

# Long runs are scanned in chunks of this many windows, stopping at the first high-entropy chunk.
_CHUNK_CHARS = 256


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, an array with the (`start`, `kind`, `end`) of each secret in `text`.

    Offsets are 0-based in code points, and `end` is exclusive. Spans are sorted by start, then by
    the order in which their kinds are listed. Each rule contributes its leftmost non-overlapping
    matches. Each character class contributes its high-entropy runs, except those that contain an
    `allowlist` match; the allowlist never suppresses a rule's match. Spans of different kinds may
    overlap. With `whole_matches`, a span also covers the matched text before the secret, such as
    the variable name in an assignment.

    Null or empty text has no secrets, and long texts are never truncated. All rows are preserved
    in order, including duplicates, and empty input produces empty output. An existing `secrets`
    column is replaced.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    spans_by_kind = [
        _find_spans(text, rule, lambda _: lit(True), whole_matches) for rule in rules
    ]
    spans_by_kind += [
        _find_spans(
            text,
            char_class.candidates(),
            _high_entropy_predicate(char_class, allowlist),
        )
        for char_class in char_classes
    ]
    ranked_spans = [_with_rank(spans, rank) for rank, spans in enumerate(spans_by_kind)]
    sorted_spans = sort_array(concat(*ranked_spans))
    return docs.withColumn(
        "secrets", transform(sorted_spans, lambda span: span.dropFields("rank"))
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of `run`.

    The entropy is log2(w) - sum(c log2 c) / w, for window size w and character counts c. Each slide
    increments one count and decrements one, so only those two terms of the sum are updated. Each
    count is stored as one byte of a binary value, so no step loops over the alphabet.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    deltas = lit([after - before for before, after in pairwise(terms)])

    def apply_event(state: Column, event: Column) -> Column:
        """Add (if positive) or remove (if negative) the character at alphabet index abs(`event`)."""
        counts = state["counts"]
        total = state["total"]
        min_total = state["least"]
        count = F.ascii(substring(counts, F.abs(event), 1).cast("string"))

        def update_state(delta: int, total: Column, min_total: Column) -> Column:
            new_counts = overlay(
                counts, F.char(count + delta).cast("binary"), F.abs(event)
            )
            return struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )

        after_removal = update_state(
            -1, total - deltas[count - 1], least(min_total, total)
        )
        return when(
            event > 0, update_state(1, total + deltas[count], min_total)
        ).otherwise(after_removal)

    def compute_max_entropy(char_indices: Column) -> Column:
        def to_events(char_index: Column, i: Column) -> Column:
            add_and_remove = array(char_index, -char_indices[i - (window - 1)])
            return when(i < window - 1, array(char_index)).otherwise(add_and_remove)

        initial_state = struct(
            lit(bytes(len(alphabet))).alias("counts"),
            lit(0.0).alias("total"),
            lit(terms[window]).alias("least"),
        )
        min_total = aggregate(
            flatten(transform(char_indices, to_events)), initial_state, apply_event
        )["least"]
        return math.log2(window) - min_total / window

    return _let(
        transform(split(run, ""), lambda char: instr(lit(alphabet), char)),
        compute_max_entropy,
    )


def _high_entropy_predicate(
    char_class: CharacterClass, allowlist: Sequence[str]
) -> Callable[[Column], Column]:
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"
    max_chunk_length = _CHUNK_CHARS + char_class.window - 1
    chunk_regex = lit(
        f"(?s)(?=(.{{{char_class.window},{max_chunk_length}}})).{{1,{_CHUNK_CHARS}}}"
    )

    def has_high_entropy(chunk: Column) -> Column:
        # Cheap prefilter: a window's entropy is at most log2 of the chunk's distinct character count.
        has_enough_distinct = size(array_distinct(split(chunk, ""))) >= math.floor(
            2**char_class.least_bits
        )
        return has_enough_distinct & (
            max_window_entropy(chunk, char_class.alphabet, char_class.window)
            >= char_class.least_bits
        )

    return lambda run: ~run.rlike(allowlist_regex) & exists(
        regexp_extract_all(run, chunk_regex, 1), has_high_entropy
    )


def _find_spans(
    text: Column,
    rule: SecretRule,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of the rule's secrets that satisfy `predicate`, or of their whole matches.

    Spark returns matches without offsets, so each end offset is computed as the cumulative length
    of the matches so far and the gaps before them.
    """

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        span = struct(
            (end - length(match if whole_matches else secret)).alias("start"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        )
        return when((length(secret) >= rule.least_length) & predicate(secret), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, _let(lengths, _prefix_sums), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _with_rank(spans: Column, rank: int) -> Column:
    def add_rank(span: Column) -> Column:
        start, kind, end = (span[name].alias(name) for name in ("start", "kind", "end"))
        return struct(start, lit(rank).alias("rank"), kind, end)

    return transform(spans, add_rank)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling, since appending would copy the array for every element."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda value, i: value + nvl(get(sums, i - stride), lit(0))
        )

    exponents = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(exponents, values, add_shifted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often lambdas in `body` use it."""
    return transform(array(value), lambda bound: body(bound))[0]
