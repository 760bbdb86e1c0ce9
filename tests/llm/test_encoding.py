from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import encoding
from cardwarden.llm.encoding import (
    DEFAULT_TOKENIZER,
    Encoder,
    encoder_for,
    read_tokenizer,
)
from cardwarden.llm.workers import release_unused_memory
from tests.llm.support import EDGE_CASE_ROWS, plain_tokenizer, generate_text

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "a",
    "the",
    "'s",
    "7",
    "!",
    "é",
    "я",
    "🙂",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=6,
)


def assert_matches_reference_tokenizer(
    encoder: Encoder, texts: list[str], name: str = DEFAULT_TOKENIZER
) -> None:
    tokens = encoder.encode(pa.array(["sliced off", *texts])[1:])
    for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = plain_tokenizer(name).encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        assert list(map(tuple, tokens.spans[start:end].tolist())) == expected.offsets


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(first_batch, second_batch):
    encoder = Encoder(plain_tokenizer(), by_word=True, with_spans=True)
    assert_matches_reference_tokenizer(encoder, first_batch)
    assert_matches_reference_tokenizer(encoder, second_batch + first_batch)


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_TOKENS", 200)
    encoder = Encoder(plain_tokenizer(), by_word=True, with_spans=True)
    for seed in (0, 1, 0, 2, 1):
        assert_matches_reference_tokenizer(encoder, [generate_text(150, seed)])


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_supports_different_tokenizer_files(name):
    texts = [text or "" for _, text in EDGE_CASE_ROWS[:-1]]
    assert_matches_reference_tokenizer(
        encoder_for(read_tokenizer(None, name), with_spans=True), texts, name
    )


def test_worker_caches_encoder_until_idle():
    definition = read_tokenizer(None)
    cached_encoder = encoder_for(definition)
    release_unused_memory()
    assert encoder_for(definition) is cached_encoder
    release_unused_memory()
    release_unused_memory()
    assert encoder_for(definition) is not cached_encoder
