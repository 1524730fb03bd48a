"""Compression-based language identification using one Zstandard dictionary per language."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    expr,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from wickline.llm.tasks import make_row_udf, sanitize_utf8
from wickline.llm.words import split_alphanumeric

UNDETERMINED = "und"

_MAX_SAMPLE_CHARS = 2**27
# Oversample because the distinct text count is approximate and the sampling is random.
_OVERSAMPLING_FACTOR = 3
# Zstandard stores barely compressible blocks raw, so without padding all short texts would tie.
_PADDING = bytes(64)
# The compressor quickly adapts to a long text, so without chunking only its start would count.
_CHUNK_SIZE = 2048
_PREDICTION_SCHEMA = "lang_pred string, score double, margin long, lang_accepted string"


def learn_dictionaries(
    docs: DataFrame, n_excerpts: int = 512, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang`, ordered by descending language frequency.

    Each dictionary is a bounded sample of up to `n_excerpts` distinct texts, with one excerpt of
    `excerpt_chars` characters taken from each at a hash-derived offset. Duplicate texts do not
    affect it. Rows with a null `lang` or no letters in their text are ignored. Raises ValueError if
    there are too many languages to broadcast the dictionaries to the executors.
    """
    labeled_docs = docs.select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8().alias("text")
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    language_stats = labeled_docs.groupBy("lang").agg(
        count("*").alias("n_rows"), approx_count_distinct("text").alias("n_texts")
    )
    max_languages = _MAX_SAMPLE_CHARS // (n_excerpts * excerpt_chars)
    top_languages = language_stats.orderBy(desc("n_rows"), "lang").limit(
        max_languages + 1
    )
    counts = {row.lang: row.n_texts for row in top_languages.collect()}
    if len(counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages; take fewer or shorter excerpts"
        )
    if not counts:
        return {}

    n_offsets = greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = substring("text", pmod(F.hash("text"), n_offsets) + 1, excerpt_chars)
    n_texts = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
    sampled = (
        labeled_docs.withColumn("draw", pmod(xxhash64("text"), n_texts[col("lang")]))
        .where(col("draw") < _OVERSAMPLING_FACTOR * n_excerpts)
        .select("draw", excerpt.alias("excerpt"), "lang")
        .distinct()
        .withColumn(
            "place",
            expr("row_number() over (partition by lang order by draw, excerpt)"),
        )
        .where(col("place") <= n_excerpts)
    )
    excerpts = defaultdict(list)
    for row in sorted(sampled.collect()):
        excerpts[row.lang].append(_normalize_text(row.excerpt))
    return {lang: b"".join(excerpts[lang]) for lang in counts if lang in excerpts}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_score: float = 0.9
) -> DataFrame:
    """Add `lang_pred`, `score`, `margin` and `lang_accepted`, based only on each row's full `text`.

    `lang_pred` is the language whose dictionary gives the smallest compressed size, with ties going
    to the first. `margin` is the gap in bytes to the second-best language. `score` is a confidence
    from 0 to 1 derived from the compressed sizes. `lang_accepted` is the prediction, or `und` if
    the score is below `min_score`.

    Null text and text without letters get `und` with score 0, as does all text if there are no
    dictionaries. Invalid UTF-8 bytes do not count as letters. All rows are preserved, including
    duplicates, empty input gives empty output, and existing columns with these names are replaced.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def make_predictor() -> Callable[[str | None], tuple]:
        languages = list(broadcast_dicts.value)
        compressors = list(map(_build_compressor, broadcast_dicts.value.values()))

        def predict(text: str | None) -> tuple:
            if not languages or not any(map(str.isalpha, text or "")):
                return UNDETERMINED, 0.0, 0, UNDETERMINED
            data = _normalize_text(text)
            chunks = [
                data[i : i + _CHUNK_SIZE] + _PADDING
                for i in range(0, len(data), _CHUNK_SIZE)
            ]
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            min_size, *other_sizes = sorted(sizes)
            # Random noise in a compressed size is about one fifth of its square root.
            score = 1 / sum(
                math.exp(5 * (min_size - size) / math.sqrt(min_size)) for size in sizes
            )
            language = languages[sizes.index(min_size)]
            accepted = language if score >= min_score else UNDETERMINED
            return (
                language,
                score,
                min(other_sizes, default=min_size) - min_size,
                accepted,
            )

        return predict

    prediction = make_row_udf(make_predictor, _PREDICTION_SCHEMA)(sanitize_utf8())
    output_cols = ("lang_pred", "score", "margin", "lang_accepted")
    return docs.withColumns({name: prediction[name] for name in output_cols})


def _normalize_text(text: str) -> bytes:
    """Lowercase the words and delimit them with single spaces, so case and layout are ignored."""
    return b" ".join([b"", *split_alphanumeric(text.lower().encode()), b""])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=4,
        write_content_size=False,
    )
    padded = _PADDING + content + _PADDING
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
