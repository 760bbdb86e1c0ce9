"""Deduplication for append-only tables whose rows may be delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.operators.sieve import KeyBloomFilter
from cardwarden.storage.scratch import Materializer

FINGERPRINT_BITS = 40


def deduplicate_deliveries(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct key with its earliest ``feed_date``. Key comparison is null-safe."""
    return rows.groupBy(*key).agg(expr("min(feed_date) AS feed_date"))


def unseen(rows: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in ``rows`` but not in ``existing``. Key comparison is null-safe.

    Non-key columns take their minimum value. A single aggregation removes both duplicates and
    existing rows, so each side is shuffled once and duplicates are combined before the shuffle.
    """
    min_exprs = [
        expr(f"min({column}) AS {column}")
        for column in rows.columns
        if column not in key
    ]
    combined = rows.selectExpr("*", "false AS _stored").unionByName(
        existing.selectExpr(*key, "true AS _stored"), allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*key).agg(
        expr("max(_stored) AS _stored"), *min_exprs
    )
    return deduplicated.filter("NOT _stored").drop("_stored")


def find_new_rows_bulk(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], store: Materializer
) -> DataFrame:
    """Return the same result as ``unseen``, optimised for large inputs of mostly new rows.

    Only a short fingerprint of each row is shuffled. Rows with a unique fingerprint have no
    duplicates and stay in their partition; the rest are compared on the full key. Both inputs
    should be cheap to rescan.
    """
    fingerprint_sql = (
        f"shiftrightunsigned(xxhash64({', '.join(key)}), {64 - FINGERPRINT_BITS})"
    )
    all_keys = rows.select(*key).unionByName(existing.select(*key))
    duplicate_fingerprints = (
        all_keys.groupBy(expr(f"{fingerprint_sql} AS fingerprint"))
        .count()
        .filter("count > 1")
    )
    bloom_filter = KeyBloomFilter.of(duplicate_fingerprints, "fingerprint", store)
    verified_new = unseen(
        bloom_filter.keep(rows, fingerprint_sql),
        bloom_filter.keep(existing, fingerprint_sql),
        key,
    )
    return bloom_filter.others(rows, fingerprint_sql).unionByName(verified_new)
