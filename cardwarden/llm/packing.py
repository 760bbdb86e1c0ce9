"""Pack tokenised documents into as few training sequences as possible, splitting only when needed.

A single packing plan for the corpus is built from the histogram of piece lengths (see
``packing_plan``). Pieces are then ranked by length, and each rank maps to one slot in the plan.

Token ids are serialised in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from cardwarden.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from cardwarden.llm.corpus import document_id, read_table, valid_text
from cardwarden.llm.encoding import encoder_for, read_tokenizer
from cardwarden.llm.packing_plan import Layout, plan_layouts
from cardwarden.llm.tasks import Columns, map_texts, settle, make_struct_udf
from cardwarden.operators.numbering import number_rows

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split it into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids`` and ``ids_crc32``. Only documents longer than ``capacity`` are split, and
    only their first piece can be shorter than that. A null or empty text yields just
    ``eos_token_id``. Rows with null or duplicate ids are processed normally. Other columns are
    ignored, and empty input returns an empty result.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        tokens = encoder_for(tokenizer_definition).encode(batch["text"])
        token_ids = np.insert(tokens.ids, tokens.bounds[1:], eos_token_id).astype("<u4")
        doc_lengths = np.diff(tokens.bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        pieces = to_binary(token_ids, lengths_to_offsets(ends - starts))
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            ends - starts,
            pieces,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = map_texts(docs.select(document_id(), valid_text()), tokenize_batch, schema)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece to a sequence, adding ``sequence_id`` and ``offset`` columns.

    Sequence ids start at 0, and pieces are laid out contiguously from offset 0. Pieces of equal
    length are ordered by a hash of ``doc_id`` and ``piece``, so the result is independent of input
    order. Duplicate rows each get their own slot, and existing ``sequence_id`` and ``offset``
    columns are overwritten. Raises ``ValueError`` if a ``length`` is not between 1 and ``capacity``.
    """
    keyed_pieces = settle(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_key")
        )
    )
    lengths = keyed_pieces.selectExpr(
        "row_key", "row.length", "xxhash64(row.doc_id, row.piece) AS tie"
    )
    ranked, _ = number_rows(lengths, ["length", "tie"])
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(ranked.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    locate_pieces = _build_piece_locator(plan_layouts(histogram, capacity))
    locate_udf = make_struct_udf(
        pieces.sparkSession, locate_pieces, "sequence_id long, offset long"
    )
    assignments = ranked.select("row_key", locate_udf(col("number")).alias("place"))
    packed_row = (
        col("row")
        .withField("sequence_id", col("place.sequence_id"))
        .withField("offset", col("place.offset"))
    )
    return (
        keyed_pieces.join(assignments, "row_key")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and list each piece's checksum and position."""
    return pack_pieces(tokenize_into_pieces(read_table(spark, folder)).drop("ids"))


def _build_piece_locator(layouts: list[Layout]) -> Callable[[pa.Array], Columns]:
    """Build a function that maps piece ranks (ordered by length) to sequence ids and offsets."""
    layout_start_ids = accumulate((layout.count for layout in layouts), initial=0)
    slots = sorted(
        (length, start_id, offset, layout.count)
        for layout, start_id in zip(layouts, layout_start_ids)
        for length, offset in zip(layout.lengths, accumulate(layout.lengths, initial=0))
    )
    _, first_sequence_ids, offsets, counts = np.array(slots, np.int64).reshape(-1, 4).T
    first_ranks = lengths_to_offsets(counts)

    def locate_pieces(ranks: pa.Array) -> Columns:
        ranks = ranks.to_numpy()
        slot_indices = first_ranks.searchsorted(ranks, "right") - 1
        return (
            first_sequence_ids[slot_indices] + ranks - first_ranks[slot_indices],
            offsets[slot_indices],
        )

    return locate_pieces
