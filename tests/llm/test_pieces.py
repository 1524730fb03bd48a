"""The merge agenda against the sentencepiece library, on a public and a hand-written model."""

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tests.llm.corpora import prose
from wickline.llm import pieces
from wickline.llm.pieces import BatchEncoder, TokenizerMismatchError
from wickline.llm.vocabulary import PieceType, Vocabulary

MODELS = ["public", "hand-written", "public with markers", "hand-written with markers"]
TEXT_FRAGMENTS = [
    *"ab ▁\n\r\t\0.,'é語😀7",
    " " * 19,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "aaaa",
    "�",
]
# Synthetic user-defined pieces that overlap with each other and with normal pieces.
MARKERS = ["<turn>", "<turn>>", "n><t", "\n\n", "▁<t", "aab", "a.*"]
TEXTS = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join).map(str.encode),
    st.lists(st.sampled_from([*MARKERS, *"ab <>\n", "urn>"]))
    .map("".join)
    .map(str.encode),
    st.text().map(str.encode),
    st.binary(),
)


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_pieces(piece_specs):
    entries = (
        field(1, text.encode())
        + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type)
        for text, score, piece_type in piece_specs
    )
    return b"".join(field(1, entry) for entry in entries)


def hand_written(model_type=2, last=PieceType.NORMAL):
    """Build a serialized model with no byte pieces, space collapsing and tied merge scores."""
    piece_specs = [("<unk>", 0, PieceType.UNKNOWN), ("<s>", 0, PieceType.CONTROL)]
    piece_specs += [
        (text, -1, PieceType.NORMAL)
        for text in ("aa", "ab", "ba", "▁a", "a▁", "a", "b", "▁")
    ]
    piece_specs += [("aaa", 0, PieceType.NORMAL), ("b▁a", -2, last)]
    return serialize_pieces(piece_specs) + field(2, bytes([3 << 3, model_type]))


def test_raises_on_mismatch_with_sentencepiece():
    encoder = BatchEncoder(hand_written())
    encoder.vocabulary.ids["ab"] = encoder.vocabulary.ids["ba"]
    with pytest.raises(TokenizerMismatchError):
        encoder.encode(pa.array([b"xab"]))


@pytest.mark.parametrize(
    "model", [hand_written(model_type=1), hand_written(last=PieceType.UNUSED)]
)
def test_rejects_models_unsupported_by_bpe_merging(model):
    with pytest.raises(ValueError):
        Vocabulary(model)
