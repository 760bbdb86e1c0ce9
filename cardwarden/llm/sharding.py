"""Deterministically shuffle rows into shards with balanced row counts.

Rows are numbered in id order, and a keyed permutation maps each row number to a shuffled position.
Shard and slot are derived from that position, so the seed and row count are enough to map between
row numbers and slots in either direction without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, struct, xxhash64

from cardwarden.llm.corpus import document_id, read_table, text_bytes
from cardwarden.llm.tasks import make_struct_udf
from cardwarden.operators.numbering import number_rows

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the integers in ``[0, size)``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def forward(self, indexes: ArrayLike) -> np.ndarray:
        return self._walk(indexes, self._network(self._keys()))

    def backward(self, positions: ArrayLike) -> np.ndarray:
        return self._walk(positions, self._network(self._keys()[::-1]))

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            shake_128(str(self.seed).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64(right + key) & mask)
            return right << half_bits | left

        return permute

    def _walk(
        self, inputs: ArrayLike, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(inputs, np.uint64, ndmin=1)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs_df: DataFrame, num_shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns to ``docs_df``.

    A row's shuffled position is ``slot * num_shards + shard``. Slots are contiguous from 0, shard
    row counts differ by at most one, and the result is independent of input order and partitioning.

    Every row gets its own slot, regardless of its text. Null ids are numbered first, duplicate ids
    are ordered by text hash, and remaining ties are broken arbitrarily. Existing columns with the
    three output names are overwritten. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs_df.select(
        struct("*").alias("row"), document_id(), xxhash64("text").alias("tie")
    )
    numbered_df, row_count = number_rows(keyed_df, ["doc_id", "tie"])
    permutation = Permutation(row_count, seed)
    permute_udf = make_struct_udf(
        docs_df.sparkSession,
        lambda indexes: [permutation.forward(indexes.to_numpy())],
        "at long",
    )
    position = permute_udf(col("number"))["at"]
    row = (
        col("row")
        .withField("row_number", col("number"))
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", expr(f"position div {num_shards}"))
    )
    return (
        numbered_df.withColumn("position", position)
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``.

    Multiple tasks may write each shard. Reading its files in name order yields the slots in order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle into eight shards and return each document's size, checksum, shard and slot."""
    return assign_shards(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
