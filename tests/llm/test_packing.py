from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    packing_manifest,
)
from cardwarden.llm.packing_plan import plan_layouts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    plain_tokenizer,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def expected_pieces(rows: list[tuple], capacity: int = 1024) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return pieces


def validate_and_count_sequences(packed, capacity: int = 1024) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    layouts = plan_layouts(histogram, capacity)
    assigned_counts = Counter()
    for lengths, count in layouts:
        assert count > 0 and 0 < sum(lengths) <= capacity
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram
    return sum(layout.count for layout in layouts)


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 7, 100, 5000]))
def test_plan_assigns_each_piece_exactly_once(data, capacity):
    counts = st.integers(1, 5) | st.integers(1, 10**11)
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), counts, max_size=12)
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert count_planned_sequences(histogram, capacity) <= 2 * ceil(
        total_tokens / capacity
    )


def test_plan_outperforms_best_fit_decreasing():
    # The classic worst case for best-fit decreasing, which needs 11,000 sequences.
    assert (
        count_planned_sequences(
            {510: 6000, 270: 6000, 260: 6000, 230: 12000}, capacity=1000
        )
        <= 9100
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 100_000).astype(int) % 1024 + 1
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    assert len(plan_layouts(histogram, 1024)) < 5000
    assert (
        count_planned_sequences(histogram, 1024) <= 1.005 * lengths.sum() * 10**5 / 1024
    )


def test_splits_only_oversized_documents_with_remainder_first(spark):
    rows = [(num_words, " the" * num_words) for num_words in (7, 8, 15)]
    pieces = tokenize_into_pieces(create_documents_df(spark, rows), capacity=8).select(
        PIECE_COLUMNS[:4]
    )
    assert to_multiset(pieces) == to_multiset(
        [(7, 0, 0, 8), (8, 0, 0, 1), (8, 1, 1, 8), (15, 0, 0, 8), (15, 1, 8, 8)]
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "'own' AS row_key", "0 AS offset")
    packed = pack_pieces(pieces)
    assert to_multiset(packed.select(PIECE_COLUMNS)) == to_multiset(
        expected_pieces(EDGE_CASE_ROWS)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == validate_and_count_sequences(packed)
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert piece.row_key == "own"


def test_packing_is_independent_of_input_partitioning(spark):
    docs = create_documents_df(
        spark, [(n, generate_text(n % 9, n)) for n in range(200)]
    )
    first, second = (
        pack_pieces(tokenize_into_pieces(docs.repartition(n), capacity=16), 16)
        for n in (1, 3)
    )
    assert to_multiset(first) == to_multiset(second)


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, [(1, generate_text(20))])),
            capacity=4,
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).isEmpty()


def test_sample_packing_overhead_is_within_one_percent(spark, medium_dir):
    packed = packing_manifest(spark, medium_dir)
    expected = expected_pieces(read_sample_rows(medium_dir, "doc_id", "text"))
    assert packed.columns == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert to_multiset(packed.select(PIECE_COLUMNS)) == to_multiset(expected)
    assert (
        validate_and_count_sequences(packed)
        <= 1.01 * sum(piece[3] for piece in expected) / 1024
    )
