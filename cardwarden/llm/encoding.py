"""Encode texts with the ``tokenizers`` library, caching the tokens of each distinct word."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from cardwarden.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from cardwarden.llm.workers import kept_between_tasks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker word cache limit, in tokens. The most recently added words are evicted first.
REMEMBERED_TOKENS = 4_000_000

# Uncached words are encoded in runs of up to RUN_WORDS words, with BATCH_RUNS runs per batch.
RUN_WORDS = 48
BATCH_RUNS = 256

# UTF-8 lead bytes of characters that are never whitespace.
IS_SAFE_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Bytes that cannot be the last byte of a space or of the space marker U+2581.
IS_SAFE_END_BYTE = ~np.isin(np.arange(256), [0x20, 0x81])


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ``ids`` of several texts, with each text's offsets in ``bounds``.

    ``spans`` holds each token's start and end character offsets within its text.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None


class Encoder:
    """Caching encoder that produces the same tokens as running ``tokenizer`` on each full text.

    With ``by_word``, the caller guarantees that a token boundary precedes every single space
    between two other characters. Texts are then split there and tokens are cached per word, which
    is several times faster on natural text. Spans are cached only if ``with_spans`` is set.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool, with_spans: bool = False):
        task = TaskContext.get()
        os.environ.setdefault(
            "RAYON_NUM_THREADS", str(max(task.cpus() if task else 1, 2))
        )
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._with_spans = with_spans
        self._words = pa.array([], pa.large_binary())
        self._known = self._encode_whole([])

    def encode(self, texts: pa.Array) -> Tokens:
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        words, text_offsets = _split_words(texts)
        cache_indices = self._look_up(words)
        token_starts = self._known.bounds[cache_indices]
        lengths = self._known.bounds[cache_indices + 1] - token_starts
        indices = concat_ranges(token_starts, lengths)
        ids = self._known.ids.take(indices)
        offsets = lengths_to_offsets(lengths)[text_offsets]
        if not self._with_spans:
            return Tokens(ids, offsets)
        starts = _compute_character_offsets(words)
        starts = starts[:-1] - np.repeat(
            starts[text_offsets[:-1]], np.diff(text_offsets)
        )
        shifts = np.repeat(starts.astype(np.int32), lengths)
        return Tokens(
            ids, offsets, self._known.spans.take(indices, axis=0) + shifts[:, None]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._known.ids) > REMEMBERED_TOKENS:
            self._forget()
        dict_array = words.dictionary_encode()
        matches = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(dict_array.dictionary.take(misses))
        return cache_indices[dict_array.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> None:
        data, offsets = from_binary(words)
        is_run_start = np.arange(len(offsets)) % RUN_WORDS == 0
        is_run_start[1:-1] |= ~_mark_word_starts(data)[offsets[1:-1]] | (
            np.diff(offsets)[1:] < 2
        )
        is_run_start[-1] = True
        runs = to_binary(data, offsets[is_run_start]).view(pa.large_string())
        tokens = self._encode_whole(runs.to_pylist())

        starts = _compute_character_offsets(words)
        spans = (
            tokens.spans
            + np.repeat(starts[is_run_start][:-1], np.diff(tokens.bounds))[:, None]
        )
        word_offsets = spans[:, 0].searchsorted(starts)
        spans -= np.repeat(starts[:-1], np.diff(word_offsets))[:, None]
        spans = spans.astype(np.int32)
        cached = self._known
        self._words = pa.concat_arrays([self._words, words])
        self._known = Tokens(
            np.concatenate([cached.ids, tokens.ids]),
            np.concatenate([cached.bounds, word_offsets[1:] + len(cached.ids)]),
            np.concatenate([cached.spans, spans]) if self._with_spans else cached.spans,
        )

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be seen first."""
        cached = self._known
        num_retained = (
            cached.bounds.searchsorted(REMEMBERED_TOKENS * 3 // 4, "right") - 1
        )
        end = cached.bounds[num_retained]
        self._words = self._words[:num_retained]
        self._known = Tokens(
            cached.ids[:end], cached.bounds[: num_retained + 1], cached.spans[:end]
        )

    def _encode_whole(self, texts: list[str]) -> Tokens:
        ids = [np.zeros(0, np.int32)]
        spans = [np.zeros(0, np.int32)]
        lengths = []
        for start in range(0, len(texts), BATCH_RUNS):
            batch = texts[start : start + BATCH_RUNS]
            encodings = self._tokenizer.encode_batch(batch, add_special_tokens=False)
            offsets = chain.from_iterable(enc.offsets for enc in encodings)
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
            )
            spans.append(np.fromiter(chain.from_iterable(offsets), np.int32))
            lengths += map(len, encodings)
        return Tokens(
            np.concatenate(ids),
            lengths_to_offsets(lengths),
            np.concatenate(spans).reshape(-1, 2),
        )


def read_tokenizer(path: str | None, default_name: str = DEFAULT_TOKENIZER) -> bytes:
    """Read a tokenizer file, by default from the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and its contents are serialised with the tasks.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
    ) as file:
        return file.read()


@kept_between_tasks
def encoder_for(definition: bytes, with_spans: bool = False) -> Encoder:
    """Return this worker's cached encoder for a JSON tokenizer definition.

    Post-processing, padding and truncation are disabled, and special token strings are encoded as
    ordinary text.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.post_processor = None
    tokenizer.encode_special_tokens = True
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_at_spaces = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return Encoder(tokenizer, splits_at_spaces, with_spans)


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag single spaces between non-whitespace characters, with an extra entry for the end."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    mask[
        spaces[
            IS_SAFE_END_BYTE[data[spaces - 1]] & IS_SAFE_START_BYTE[data[spaces + 1]]
        ]
    ] = True
    return mask


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading spaces, and each text's offsets into the word array."""
    data, offsets = from_binary(texts)
    is_boundary = _mark_word_starts(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary(data, word_offsets), word_offsets.searchsorted(offsets)


def _compute_character_offsets(words: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.utf8_length(words.view(pa.large_string())).to_numpy())
