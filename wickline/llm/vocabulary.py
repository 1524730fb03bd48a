"""A SentencePiece BPE vocabulary that encodes or decodes one word or text at a time."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from heapq import heapify, heappop, heappush

import numpy as np

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece protobuf field numbers for the model, a piece, and the trainer and normalizer specs.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 35, 44
_RULES, _ADDS_PREFIX, _SQUEEZES_SPACES = 2, 3, 4
_BPE_MODEL_TYPE = 2

# During decoding, lone surrogates are placeholders for control pieces and non-ASCII bytes.
_EMPTY_PLACEHOLDER = "\ud800"
_SURROGATE_PATTERN = re.compile(f"[{_EMPTY_PLACEHOLDER}\udc80-\udcff]+")
_SURROGATE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Piece types that represent literal text.
_TEXT_PIECE_TYPES = (PieceType.NORMAL, PieceType.USER_DEFINED)


class Vocabulary:
    """The vocabulary of a serialized model. Raises ValueError for non-BPE or unsupported models."""

    def __init__(self, model: bytes) -> None:
        fields = _fields(model)
        trainer, normalizer, denormalizer = (
            _parse_settings(b"".join(fields[number]))
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = list(map(_parse_settings, fields[_PIECES]))
        texts = [piece[_TEXT].decode() for piece in pieces]
        self._kinds = [piece.get(_KIND, PieceType.NORMAL) for piece in pieces]
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise ValueError("The model is not of the merge (BPE) type")
        if denormalizer.get(_RULES) or PieceType.UNUSED in self._kinds:
            raise ValueError("Unused pieces and denormalizers are not supported")

        self.ids = {
            texts[i]: i
            for i, kind in enumerate(self._kinds)
            if kind in _TEXT_PIECE_TYPES
        }
        user_defined = [
            texts[i]
            for i, kind in enumerate(self._kinds)
            if kind == PieceType.USER_DEFINED
        ]
        longest_first = "|".join(
            map(re.escape, sorted(user_defined, key=len, reverse=True))
        )
        self._fixed = re.compile(f"({longest_first})") if user_defined else None
        self.unknown_id = self._kinds.index(PieceType.UNKNOWN)
        self._costs = {
            text: -struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
            for text, i in self.ids.items()
        }
        byte_ids = {
            int(texts[i][1:-1], 16): i
            for i, k in enumerate(self._kinds)
            if k == PieceType.BYTE
        }
        self._byte_ids = byte_ids if trainer.get(_BYTE_FALLBACK) else None
        self._squeezes_spaces = normalizer.get(_SQUEEZES_SPACES, True)
        self._drops_first_space = self._squeezes_spaces or normalizer.get(
            _ADDS_PREFIX, True
        )

        self._surfaces = np.array(
            [text.replace(SPACE_MARK, " ") for text in texts], object
        )
        self._surfaces[np.equal(self._kinds, PieceType.CONTROL)] = _EMPTY_PLACEHOLDER
        unknown_surface = trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        self._surfaces[self.unknown_id] = unknown_surface.decode()
        for byte, i in byte_ids.items():
            self._surfaces[i] = bytes([byte]).decode(errors="surrogateescape")

    def encode(self, word: str) -> list[int]:
        """Encode normalized text as piece IDs. Unknown characters use byte fallback if enabled."""
        ids = []
        for symbol in self._around_fixed(word) if self._fixed else self._merged(word):
            if (piece_id := self.ids.get(symbol)) is not None:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids

    def _around_fixed(self, word: str) -> Iterator[str]:
        """Keep user-defined pieces intact (leftmost-longest match) and apply BPE between them."""
        for index, segment in enumerate(self._fixed.split(word)):
            yield from [segment] if index % 2 else self._merged(segment)

    def _merged(self, word: str) -> list[str]:
        """Apply BPE: start from characters and repeatedly merge the highest-scoring adjacent pair.

        Candidate pairs are kept in a heap, ordered by descending score and then by position. Pairs
        invalidated by an earlier merge stay in the heap and are skipped when popped.
        """
        get_cost, length = self._costs.get, len(word)
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapify(heap)
        # Indexed by start offset: the symbol's end (0 once merged) and the previous symbol's start.
        ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length))
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if (
                    start
                    and (cost := get_cost(word[prev_starts[start] : end])) is not None
                ):
                    heappush(heap, (cost, prev_starts[start], start, end))
                if (
                    end < length
                    and (cost := get_cost(word[start : ends[end]])) is not None
                ):
                    heappush(heap, (cost, start, end, ends[end]))
        return [word[start:end] for start, end in enumerate(ends) if end]

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece IDs to text. Out-of-range IDs are decoded as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self.unknown_id)
        parts = self._surfaces[ids].tolist()
        for index, piece_id in enumerate(ids if self._drops_first_space else ()):
            if self._kinds[piece_id] in _TEXT_PIECE_TYPES:
                parts[index] = parts[index].removeprefix(" ")
            if parts[index] != _EMPTY_PLACEHOLDER and (
                parts[index] or not self._squeezes_spaces
            ):
                break
        return _SURROGATE_PATTERN.sub(_decode_byte_pieces, "".join(parts))


def _decode_byte_pieces(stand_ins: re.Match[str]) -> str:
    """Decode runs of byte pieces as UTF-8, with a replacement character for each invalid byte."""
    runs = (
        run.encode(errors="surrogateescape")
        for run in stand_ins[0].split(_EMPTY_PLACEHOLDER)
    )
    return "".join(run.decode(errors="surrogateescape") for run in runs).translate(
        _SURROGATE_REPLACEMENTS
    )


def disable_normalizer(model: bytes) -> bytes:
    """Return the model with normalization disabled, for text that is already normalized.

    Appending the settings is enough, because later protobuf values override earlier ones.
    """
    settings = bytes(
        [_RULES << 3 | 2, 0, _ADDS_PREFIX << 3, 0, _SQUEEZES_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(settings)]) + settings


def _parse_settings(message: bytes) -> dict[int, int | bytes]:
    return {number: values[-1] for number, values in _fields(message).items()}


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
