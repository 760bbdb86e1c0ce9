"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, each distinct chunk gets a short id that is checked
for collisions, and texts are compared by their recipes (ordered lists of chunk ids). Chunk bytes
are shuffled once, for the collision check. Full documents are not shuffled, regardless of length.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, replace
from hashlib import sha256, shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, monotonically_increasing_id

from cardwarden.llm.corpus import document_id, filter_documents, read_table, text_bytes
from cardwarden.llm.tasks import Columns, map_texts, settle
from cardwarden.operators.joins import lookup_join

# The gear hash (Xia et al., 2014) sums a random number per byte, shifted by the byte's distance.
GEAR_HASH_TABLE = np.frombuffer(shake_128(b"gear").digest(512), "<u2")
DIGEST_BYTES = sha256().digest_size


@dataclass(frozen=True)
class Chunker:
    """Split text into chunks of about ``min_bytes + spacing`` bytes, capped at ``max_bytes``."""

    min_bytes: int = 256
    spacing: int = 1024
    max_bytes: int = 16384
    id_bytes: int = 12

    def cut(self, text: bytes) -> list[bytes]:
        cut_points = self._cut_points(text) if len(text) > self.min_bytes else []
        chunks, start = [], 0
        while start < len(text):
            i = bisect_left(cut_points, start + self.min_bytes)
            end = min(
                cut_points[i] if i < len(cut_points) else len(text),
                start + self.max_bytes,
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def identify(self, chunk: bytes) -> bytes:
        return sha256(chunk).digest()[: self.id_bytes]

    def _cut_points(self, text: bytes) -> list[int]:
        rolling_hash = GEAR_HASH_TABLE.take(np.frombuffer(text, np.uint8))
        for window in (1, 2, 4, 8):
            rolling_hash[window:] += rolling_hash[:-window] << window
        return (np.flatnonzero(rolling_hash < 2**16 // self.spacing) + 1).tolist()


def build_chunk_store(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the distinct ``contents`` per ``chunk_id``. More than one means a hash collision."""

    def extract_chunks(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        chunks = list(
            dict.fromkeys(chunk for text in texts for chunk in chunker.cut(text))
        )
        return [chunker.identify(chunk) for chunk in chunks], chunks

    chunks = map_texts(
        docs.select(text_bytes()), extract_chunks, "chunk_id binary, chunk binary"
    )
    return chunks.groupBy("chunk_id").agg(collect_set("chunk").alias("contents"))


def resolve_chunk_id_collisions(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> Chunker:
    """Return the chunker with its ids widened until no chunks in ``docs`` collide."""
    while not settle(
        build_chunk_store(docs, chunker).filter("size(contents) > 1")
    ).isEmpty():
        if chunker.id_bytes >= DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256 digest")
        chunker = replace(chunker, id_bytes=min(2 * chunker.id_bytes, DIGEST_BYTES))
    return chunker


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each ``doc_id`` with its ``recipe`` (concatenated chunk ids) and ``text_sha256``."""

    def build_recipes(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return (
            batch["doc_id"],
            [b"".join(map(chunker.identify, chunker.cut(text))) for text in texts],
            [sha256(text).hexdigest() for text in texts],
        )

    rows = docs.select(document_id(), text_bytes())
    return map_texts(
        rows, build_recipes, "doc_id long, recipe binary, text_sha256 string"
    )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group, the row
    with the largest ``doc_id`` is kept; null ids sort lowest. Identical rows all count towards
    ``group_size``, and at most one is kept. Other columns are ignored, and empty input produces
    empty output.
    """
    recipes = build_chunk_recipes(docs, resolve_chunk_id_collisions(docs, chunker))
    recipes = settle(recipes.withColumn("row_key", monotonically_increasing_id()))
    groups = recipes.groupBy("recipe").agg(
        expr("max(struct(doc_id, row_key)) AS winner"), expr("count(*) AS group_size")
    )
    return lookup_join(recipes, groups, "recipe", "inner").selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_key = winner.row_key AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, chunker))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir))
