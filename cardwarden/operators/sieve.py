"""A bounded-size Bloom filter that prefilters rows at scan time, before any shuffle.

The filter has no false negatives. Its false positive rate grows as it fills up, so it is always
followed by an exact step and false positives never affect results.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwarden.storage.scratch import Materializer

# Maximum number of 64-bit words to broadcast, regardless of key count. Must be a power of two.
WORDS = 1 << 20
BITS_PER_ENTRY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter over keys or (key, detail) pairs, such as (card, day).

    Keys and details are SQL expressions. A key must have the same type when building and probing
    the filter; a detail must be an integer. All bits for a key are stored in one word, so a single
    join can test all of its details.
    """

    words: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        store: Materializer,
        details: Collection[str] = ("0",),
    ) -> KeyBloomFilter:
        """Build a filter containing each row's key paired with each of the ``details``."""
        grouped = _with_word_index(rows, key).groupBy("_word")
        return cls(
            store(
                grouped.agg(
                    expr(f"bit_or({' | '.join(map(_bit_mask_sql, details))}) AS _bits")
                )
            )
        )

    def keep(
        self, rows: DataFrame, key: str, details: Collection[str] = ("0",)
    ) -> DataFrame:
        """Return rows whose key may be in the filter for any of the ``details``."""
        return self._where(rows, key, " OR ".join(map(_is_marked, details)))

    def others(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows ``keep`` drops by default, whose keys are definitely not in the filter."""
        return self._where(rows, key, f"NOT {_is_marked('0')}")

    def _where(self, rows: DataFrame, key: str, condition: str) -> DataFrame:
        joined_df = _with_word_index(rows, key).join(
            broadcast(self.words), "_word", "left"
        )
        return joined_df.filter(condition).select(rows.columns)


def thinned_to(
    rows: DataFrame, wanted: DataFrame, key: str, store: Materializer
) -> DataFrame:
    """Return rows whose key occurs in ``wanted``, plus any Bloom filter false positives."""
    return KeyBloomFilter.of(wanted, key, store).keep(rows, key)


def _with_word_index(rows: DataFrame, key: str) -> DataFrame:
    hashed_df = rows.selectExpr("*", f"xxhash64({key}) AS _hash")
    return hashed_df.selectExpr("*", f"_hash & {WORDS - 1} AS _word")


def _bit_mask_sql(detail: str) -> str:
    bit_positions = [
        f"int(xxhash64(_hash, bigint({detail}), {n}) & 63)"
        for n in range(BITS_PER_ENTRY)
    ]
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"


def _is_marked(detail: str) -> str:
    return f"(_bits IS NOT NULL AND ({_bit_mask_sql(detail)} & ~_bits) = 0)"
