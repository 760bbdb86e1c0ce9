"""Read a corpus and apply keep/drop decisions to its rows.

Document operators read the columns ``doc_id`` (an integer) and ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from cardwarden.llm.tasks import settle

# Broadcast up to this many decisions (about 100 bytes each) to avoid shuffling document text.
MAX_BROADCAST_DECISIONS = 1_000_000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def filter_documents(
    docs: DataFrame,
    decisions: DataFrame,
    broadcast_verdicts: int = MAX_BROADCAST_DECISIONS,
) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept``, with all columns unchanged.

    ``decisions`` has one row per document, keyed by ``doc_id`` and ``text_sha256``. If one of
    several rows with the same key is kept, the row whose JSON form sorts first is returned.
    """
    join_key = struct("doc_id", "text_sha256").alias("identity")
    keys_with_drops = settle(
        decisions.groupBy(join_key)
        .agg(expr("bool_or(kept) AS one_stays"), expr("bool_and(kept) AS all_stay"))
        .filter("NOT all_stay")
    )
    if keys_with_drops.count() <= broadcast_verdicts:
        keys_with_drops = broadcast(keys_with_drops)
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    rows = docs.select(struct("*").alias("row"), document_id(), digest).select(
        "row", join_key
    )
    result = rows.join(keys_with_drops, "identity", "left_anti")
    duplicate_keys = keys_with_drops.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates = rows.join(duplicate_keys, "identity", "left_semi").groupBy(
            "identity"
        )
        result = result.unionByName(
            duplicates.agg(expr("min_by(row, to_json(row)) AS row"))
        )
    return result.select("row.*")
