"""Encode texts to SentencePiece ids and decode them, in Arrow batches.

A BPE merge cannot join two bytes that are never adjacent in any piece. Each batch is therefore
split at all such boundaries into words that are encoded independently. Arrow deduplicates the
words, those missing from the worker's cache go through the BPE encoder, and Arrow reassembles the
ids in their original order.

The sentencepiece library normalizes the texts and validates every word the BPE encoder processes.
No shuffle is required.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from wickline.llm.tasks import bounded_slices, text_bytes
from wickline.llm.vocabulary import Vocabulary, disable_normalizer

_SLICE_BYTES = 2**21
_REMEMBERED_BYTES, _ENTRY_OVERHEAD = 2**26, 120


class TokenizerMismatchError(Exception):
    """Raised when the BPE encoder and the sentencepiece library produce different ids."""


def encode_texts(
    docs: DataFrame, model: bytes, check_whole_texts: bool = False
) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without BOS or EOS ids.

    `model` is a serialized SentencePiece BPE model. Ties between merges go to the leftmost, and
    user-defined pieces, such as chat markers, are never split or merged. The job fails with
    TokenizerMismatchError if the library encodes any word differently. `check_whole_texts` also
    validates each full text against the library, which roughly doubles the run time.

    A null or empty text yields no ids, and each invalid UTF-8 byte is treated as a replacement
    character. Row order and duplicate rows are preserved, empty input yields empty output, and an
    existing `ids` column is overwritten.
    """
    encode_batches = _make_encode_fn(docs, model, check_whole_texts)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for ids, _ in encode_batches(batches))

    return docs.withColumn("ids", arrow_udf(encode, "array<int>")(text_bytes()))


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Add a `decoded` column with the text decoded from the `ids` array, without truncation.

    A null or empty array decodes to an empty string, and control pieces produce no output. Null or
    out-of-vocabulary ids decode as the unknown piece. Row order and duplicate rows are preserved,
    empty input yields empty output, and an existing `decoded` column is overwritten.
    """
    broadcast = _broadcast_model(df, model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(broadcast.value["model"])
        return (_decode_batch(ids, vocabulary) for ids in batches)

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def round_trip(
    docs: DataFrame, model: bytes, check_whole_texts: bool = False
) -> DataFrame:
    """Apply `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    encode_batches = _make_encode_fn(docs, model, check_whole_texts)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, vocabulary in encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(ids, vocabulary)], ["ids", "decoded"]
            )

    result = arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
        text_bytes()
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class BatchEncoder:
    """Encodes arrays of texts, with a size-bounded cache of token ids per word."""

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)
        self._word_library = SentencePieceProcessor(
            model_proto=disable_normalizer(model)
        )
        self.vocabulary = Vocabulary(model)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self._can_cut[pair] = False

    def encode(self, texts: pa.Array, check_whole_texts: bool = False) -> pa.Array:
        """Return a list of token ids for each text in a binary array."""
        raw_texts = texts.to_pylist()
        words, word_offsets = self._words(
            [self._library.normalize(text) for text in raw_texts]
        )
        words = words.dictionary_encode()
        packed_ids = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, byte_offsets, data = (
            pa.array(packed_ids, pa.large_binary()).take(words.indices).buffers()
        )
        id_offsets = np.frombuffer(byte_offsets, np.int64)[word_offsets] // 4
        ids = np.frombuffer(data or b"", np.int32, id_offsets[-1])

        # Collapse consecutive unknown ids within a text into one, even across word boundaries.
        unknown_indices = np.flatnonzero(ids == self.vocabulary.unknown_id)
        if len(
            repeats := np.setdiff1d(
                unknown_indices[1:][np.diff(unknown_indices) == 1], id_offsets
            )
        ):
            ids = np.delete(ids, repeats)
            id_offsets = id_offsets - np.searchsorted(repeats, id_offsets)
        id_lists = pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)
        if check_whole_texts:
            _validate_encoding(self._library, raw_texts, id_lists.to_pylist())
        return id_lists

    def _words(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words, and the offsets that delimit each text's words."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=1)
        is_boundary[1:-1] = self._can_cut.ravel()[byte_pairs]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, text_offsets)

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = list(map(self._known.get, words))
        uncached_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_words = [words[index] for index in uncached_indices]
        encoded = [self.vocabulary.encode(word.decode()) for word in uncached_words]
        _validate_encoding(self._word_library, uncached_words, encoded)
        for index, word, ids in zip(uncached_indices, uncached_words, encoded):
            packed[index] = self._known[word] = array("i", ids).tobytes()
            self._known_bytes += len(word) + len(packed[index]) + _ENTRY_OVERHEAD
        return packed


def _validate_encoding(
    processor: SentencePieceProcessor, texts: list[bytes], actual: list[list[int]]
) -> None:
    expected = processor.encode(texts, num_threads=1) if texts else []
    if actual != expected:
        text = next(
            text
            for text, ids, expected_ids in zip(texts, actual, expected)
            if ids != expected_ids
        )
        raise TokenizerMismatchError(
            f"The library encodes the text that begins {text[:80]!r} otherwise"
        )


def _decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(vocabulary.unknown_id).to_numpy()
    offsets = np.append(0, id_lists.value_lengths().fill_null(0)).cumsum().tolist()
    texts = (vocabulary.decode(ids[start:end]) for start, end in pairwise(offsets))
    return pa.array(map(str.encode, texts), pa.string())


def _make_encode_fn(docs: DataFrame, model: bytes, check_whole_texts: bool) -> Callable:
    """Build a function that encodes text batches in size-bounded slices, yielding (ids, vocabulary).

    Workers reuse a broadcast across tasks, so storing the encoder in it preserves the word cache.
    """
    broadcast = _broadcast_model(docs, model)

    def encode_batches(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[pa.Array, Vocabulary]]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BatchEncoder(broadcast.value["model"])
        encoder = broadcast.value["encoder"]
        for texts in batches:
            for batch_slice in bounded_slices(texts, _SLICE_BYTES):
                yield encoder.encode(batch_slice, check_whole_texts), encoder.vocabulary

    return encode_batches


def _broadcast_model(df: DataFrame, model: bytes) -> Broadcast:
    """Validate the model on the driver, then broadcast it to the executors."""
    Vocabulary(model)
    return df.sparkSession.sparkContext.broadcast({"model": model})
