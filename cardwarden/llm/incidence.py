"""Block operations on the sparse incidence matrix of documents by word shingles.

Each column is a 64-bit shingle hash, and each row is stored as a sorted array of its columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from xxhash import xxh3_64_intdigest

from cardwarden.llm.arrays import from_binary, find_run_offsets, to_binary
from cardwarden.llm.tasks import Columns, map_batches, map_texts

# Approximate amount of input text whose entries make up one column block.
COLUMN_BLOCK_TEXT_BYTES = 48 << 20

# Number of columns per dense panel when accumulating a matrix product.
PANEL_COLUMNS = 2048

# Shuffle record from one row batch to one column block, as packed arrays: row keys (``rows``),
# per-row counts of values in ``columns`` (``entries``), and per-row counts of additional shingles
# already found to be shared within the batch (``known``).
COLUMN_BLOCK_SCHEMA = (
    "block int, rows binary, entries binary, known binary, columns binary"
)

# Shuffle record from a column block back to a row block: each row's partial ``shared`` count.
PARTIAL_COUNT_SCHEMA = "block int, rows binary, shared binary"


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return distinct shingle hashes: one if the text is shorter than ``words``, none if blank."""
    hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(hashes):
        return hashes.view(np.int64)
    weights = _position_weights(words)[: len(hashes)]
    shingles = np.sort(np.correlate(hashes, weights).view(np.int64))
    return shingles[find_run_offsets(shingles)[:-1]]


def count_shared_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Return the ``shared`` shingle count for each ``key`` whose ``text`` overlaps another row's.

    The matrix is transposed into column blocks, where columns are identified by only 32 bits.
    Column or key collisions can only increase a count, so the counts are safe upper bounds. A
    column repeated within a row batch is shuffled once, so frequent shingles do not cause skew.
    """
    text_bytes = docs.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(num_partitions, -(-text_bytes // COLUMN_BLOCK_TEXT_BYTES))
    packed = map_texts(
        docs.select("key", "text"),
        lambda batch: _pack_column_blocks(batch, words, blocks),
        COLUMN_BLOCK_SCHEMA,
    )
    count_fn = partial(_count_shared, blocks=blocks)
    counts = map_batches(
        packed.repartitionById(blocks, "block"), count_fn, PARTIAL_COUNT_SCHEMA
    )
    return map_batches(
        counts.repartitionById(blocks, "block"),
        _sum_partial_counts,
        "key long, shared long",
    )


def count_pairwise_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the columns shared by each pair of rows by multiplying two row blocks.

    Only columns present on both sides contribute. They are reindexed densely and the product is
    accumulated one panel at a time, so memory does not grow with row length.
    """
    sides = [_sort_entries_by_column(left), _sort_entries_by_column(right)]
    distinct_columns = [columns[find_run_offsets(columns)[:-1]] for _, columns in sides]
    common_columns = np.intersect1d(*distinct_columns, assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_columns), PANEL_COLUMNS):
        columns = common_columns[start : start + PANEL_COLUMNS]
        a, b = (
            _build_dense_panel(*side, height, columns)
            for side, height in zip(sides, counts.shape)
        )
        counts += (a @ b.T).astype(np.int64)
    return counts


@cache
def _position_weights(words: int) -> np.ndarray:
    return np.frombuffer(shake_128(b"shingle").digest(8 * words), "<u8") | 1


def _pack_column_blocks(batch: pa.RecordBatch, words: int, blocks: int) -> Columns:
    matrix = [hash_shingles(text, words) for text in batch["text"].to_pylist()]
    columns = np.concatenate(matrix).view(np.uint64)
    order = columns.argsort()
    rows = np.repeat(np.arange(len(matrix)), [len(row) for row in matrix])[order]
    columns = columns[order]
    is_first = np.diff(columns, prepend=~columns[:1]) != 0
    is_unique = is_first & np.roll(is_first, -1)

    # Assign repeated columns to a sentinel row whose count is not needed.
    sentinel_row = len(matrix)
    keys = np.append(batch["key"].to_numpy(), 0)
    block_ids = ((columns[is_first] >> 32) * blocks >> 32).astype(np.int64)
    cells = block_ids * len(keys) + np.where(is_unique, rows, sentinel_row)[is_first]
    cell_order = cells.argsort()
    cells = cells[cell_order]
    truncated_hashes = columns[is_first][cell_order].astype(np.uint32)

    local_counts = np.bincount(rows[~is_unique], minlength=len(keys))
    overlap_rows = np.flatnonzero(local_counts)
    overlap_cells = keys[overlap_rows] % blocks * len(keys) + overlap_rows
    output_cells = np.union1d(cells[find_run_offsets(cells)[:-1]], overlap_cells)
    shared_counts = np.zeros(len(output_cells), np.int32)
    shared_counts[output_cells.searchsorted(overlap_cells)] = local_counts[overlap_rows]
    cell_offsets = np.append(cells.searchsorted(output_cells), len(cells))
    block_offsets = find_run_offsets(output_cells // len(keys))
    return (
        output_cells[block_offsets[:-1]] // len(keys),
        to_binary(keys[output_cells % len(keys)], block_offsets),
        to_binary(np.diff(cell_offsets).astype(np.int32), block_offsets),
        to_binary(shared_counts, block_offsets),
        to_binary(truncated_hashes, cell_offsets[block_offsets]),
    )


def _count_shared(packets: Iterator[pa.RecordBatch], blocks: int) -> Iterator[Columns]:
    """Count the entries that each row shares with other rows within one column block."""
    keys, lengths, local_counts, columns = _unpack(
        packets, rows=np.int64, entries=np.int32, known=np.int32, columns=np.uint32
    )
    entries = columns.astype(np.uint64) << 32
    entries |= np.repeat(np.arange(len(keys), dtype=np.uint32), lengths)
    entries.sort()
    is_same_column = (entries[1:] ^ entries[:-1]) < 2**32
    is_shared = np.zeros(len(entries), bool)
    is_shared[1:] = is_same_column
    is_shared[:-1] |= is_same_column
    counts = local_counts + np.bincount(
        entries[is_shared].astype(np.uint32), minlength=len(keys)
    )
    overlap_rows = np.flatnonzero(counts)
    overlap_rows = overlap_rows[np.argsort(keys[overlap_rows] % blocks)]
    keys = keys[overlap_rows]
    counts = counts[overlap_rows].astype(np.int32)
    offsets = find_run_offsets(keys % blocks)
    yield keys[offsets[:-1]] % blocks, to_binary(keys, offsets), to_binary(
        counts, offsets
    )


def _sum_partial_counts(tallies: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    keys, counts = _unpack(tallies, rows=np.int64, shared=np.int32)
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    yield distinct_keys, np.bincount(key_indices, counts).astype(np.int64)


def _unpack(batches: Iterator[pa.RecordBatch], **dtypes: type) -> list[np.ndarray]:
    """Unpack the named binary columns and concatenate their values across a block's batches."""
    parts = [[np.zeros(0, dtype) for dtype in dtypes.values()]]
    parts += (
        [from_binary(batch[name], dtype)[0] for name, dtype in dtypes.items()]
        for batch in batches
    )
    return list(map(np.concatenate, zip(*parts)))


def _sort_entries_by_column(block: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and columns of a block's entries, sorted by column."""
    columns = block.flatten().to_numpy()
    order = columns.argsort()
    return block.value_parent_indices().to_numpy()[order], columns[order]


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, panel_cols: np.ndarray
) -> np.ndarray:
    span = slice(
        columns.searchsorted(panel_cols[0]),
        columns.searchsorted(panel_cols[-1], "right"),
    )
    indices = panel_cols.searchsorted(columns[span])
    in_panel = panel_cols[indices] == columns[span]
    panel = np.zeros((height, len(panel_cols)), np.float32)
    panel[rows[span][in_panel], indices[in_panel]] = 1
    return panel
