"""A Bloom filter stored as a table, so it can scale beyond a single machine's memory.

All bits for a value fall in one 64-bit word. The filter is built by aggregating on the word index
and probed with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# These settings give a false positive rate of about 0.1%.
BITS_PER_VALUE = 24
NUM_HASHES = 7

FILTER_FIELDS = ("word bigint", "bits bigint", "words bigint")


def build_bloom_filter(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter on ``column``, sized for ``capacity`` values.

    Each row holds a non-empty word's index (``word``), its ``bits`` and the word count (``words``).
    """
    n_words = capacity * BITS_PER_VALUE // 64 + 1
    return (
        df.groupBy(expr(f"{_word_index_sql(column, n_words)} AS word"))
        .agg(expr(f"bit_or({_bit_mask_sql(column)}) AS bits"))
        .selectExpr("*", f"{n_words}L AS words")
    )


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a column that is true for every value in the filter, with rare false positives."""
    metadata = bloom_filter.select("words").first()
    indexed = df.selectExpr(
        "*", f"{_word_index_sql(column, metadata.words if metadata else 1)} AS word"
    )
    return indexed.join(bloom_filter, "word", "left").selectExpr(
        *df.columns,
        f"({_bit_mask_sql(column)} & ~coalesce(bits, 0L)) = 0 AS {output_column}",
    )


def _word_index_sql(column: str, n_words: int) -> str:
    return f"pmod(xxhash64({column}), {n_words}L)"


def _bit_mask_sql(column: str) -> str:
    bit_exprs = [
        f"shiftleft(1L, int(xxhash64({seed}, {column}) & 63))"
        for seed in range(NUM_HASHES)
    ]
    return f"({' | '.join(bit_exprs)})"
