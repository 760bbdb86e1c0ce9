from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from cardwarden.llm.arrays import lengths_to_offsets
from cardwarden.llm.encoding import Tokens, read_tokenizer
from cardwarden.llm.piece_model import Piece, PieceModel
from cardwarden.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    verified_piece_ids,
)
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_sample_rows
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "\n",
    "\t",
    "▁",
    "a",
    "the",
    "ing",
    "12",
    "я",
    "ﬁ",
    "🙂",
    "𒀀",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def variant(changes: str = "") -> PieceModel:
    """Load the public model, optionally modified to cover other SentencePiece format features."""
    proto = ModelProto.FromString(read_tokenizer(None, DEFAULT_MODEL))
    if "unigram" in changes:
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece, score in zip(
            proto.pieces, np.random.default_rng(0).uniform(-14, -3, 32000)
        ):
            # Disable repeated-character pieces, which can produce segmentations with tied scores.
            if piece.type == Piece.NORMAL and len(piece.piece) > 1 == len(
                set(piece.piece)
            ):
                piece.type = Piece.UNUSED
            piece.score = score
    if "normalising" in changes:
        serialized_spec = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        character_map = NormalizerSpec.FromString(serialized_spec).precompiled_charsmap
        proto.normalizer_spec.precompiled_charsmap = character_map
        proto.normalizer_spec.remove_extra_whitespaces = True
    if "bare" in changes:
        proto.normalizer_spec.add_dummy_prefix = proto.trainer_spec.byte_fallback = (
            False
        )
        del proto.pieces[3:259]
    return PieceModel(proto.SerializeToString())


@pytest.mark.parametrize(
    "changes", ["", "bare", "normalising", "unigram", "bare normalising unigram"]
)
@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_rebuilt_models_match_sentencepiece(changes, texts):
    model = variant(changes)
    tokens = model.encode(pa.array(texts))
    expected = model.original.encode(texts)
    assert [
        tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)
    ] == expected
    assert model.decode(tokens).to_pylist() == [
        model.original.decode(ids) for ids in expected
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2) | st.integers(259, 31999), max_size=6), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    tokens = Tokens(
        np.array(sum(id_lists, []), np.int32),
        lengths_to_offsets(list(map(len, id_lists))),
    )
    assert variant().decode(tokens).to_pylist() == [
        variant().original.decode(ids) for ids in id_lists
    ]


def test_edge_case_rows_round_trip(spark):
    encoded = encode_pieces(create_documents_df(spark, EDGE_CASE_ROWS), verify=True)
    assert to_multiset(encoded.select("parity", "round_trip")) == {
        (True, True): len(EDGE_CASE_ROWS)
    }
    assert to_multiset(decode_pieces(encoded)) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_literal_space_marker_fails_round_trip_check(spark):
    encoded = encode_pieces(
        create_documents_df(spark, [(1, "a▁b")]), verify=True
    ).first()
    assert (encoded.parity, encoded.round_trip) == (True, False)


def test_decodes_null_control_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, [1, 2]),
        (3, [None]),
        (4, [99999]),
        (5, [3 + 0xE2, 3 + 0x96, 3 + ord("a")]),
    ]
    decoded = decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert dict(decoded.collect()) == {1: "", 2: "", 3: " ⁇ ", 4: " ⁇ ", 5: "��a"}


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).isEmpty()


def test_sample_token_ids_match_sentencepiece(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "doc_id", "text"))
    for row in verified_piece_ids(spark, small_dir).collect():
        ids = variant().original.encode(texts.pop(row.doc_id))
        assert row[1:] == (len(ids), ids, True, True)
    assert not texts
