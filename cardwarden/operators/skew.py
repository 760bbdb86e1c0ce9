"""Detect hot keys with too many rows for one task, such as a pooled card or a web terminal.

Operators use hot keys only to choose a partitioning strategy. Every row is processed either way,
and results do not depend on which keys are detected.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Minimum row count for a hot key, regardless of table size. Can be overridden in the session config.
DEFAULT_HOT_KEY_THRESHOLD = 100_000
HOT_KEY_THRESHOLD_SETTING = "spark.cardwarden.hotKeyRows"

# Maximum number of hot values per column to inline in a query plan, most frequent first.
MAX_HOT_KEYS = 1000

# Row counts are estimated from a sample where a key at the threshold appears about this many times.
SAMPLE_HITS = 200


@dataclass(frozen=True)
class HotKeys:
    """Hot key values by column, possibly including null.

    ``in_bursts`` is true if a card is hot even within a few minutes, so time slots cannot split it.
    ``crowded`` names the columns whose number of hot values exceeds the listing limit.
    """

    values: Mapping[str, Collection[str | None]] = field(default_factory=dict)
    in_bursts: bool = False
    crowded: Collection[str] = ()

    def any_in(self, key: str) -> bool:
        return bool(self.values.get(key))

    def is_hot(self, key: str) -> Column:
        values = self.values.get(key, ())
        is_listed = col(key).isin([value for value in values if value is not None])
        return (
            is_listed | col(key).isNull()
            if None in values
            else is_listed & col(key).isNotNull()
        )

    def apart(
        self,
        df: DataFrame,
        key: str,
        regular: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply separate transforms to regular and hot keys, and union the results.

        Both transforms must return the same columns. If the column exceeds the listing limit, any
        key may be hot, so all rows use the ``hot`` transform.
        """
        if key in self.crowded:
            return hot(df)
        if not self.any_in(key):
            return regular(df)
        is_hot = self.is_hot(key)
        return regular(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the minimum row count for a hot key in the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )


def find_hot_keys(operations: DataFrame, listed_keys: int = MAX_HOT_KEYS) -> HotKeys:
    """Detect hot cards and terminals by sampling operations. ``trans_date`` may still be a string.

    Only three columns are read, so pass a plain table scan.
    """
    threshold = get_hot_key_threshold(operations)
    if operations.count() < threshold:
        return HotKeys()
    fraction = min(SAMPLE_HITS / threshold, 1.0)
    card_ten_minute_bucket = "concat_ws(' ', card_num, left(string(trans_date), 15))"
    sample = operations.sample(fraction, seed=0).selectExpr(
        f"""stack(3, 'card_num', card_num, 'terminal', terminal, 'burst', {card_ten_minute_bucket})
        AS (key, value)"""
    )
    hot_counts = (
        sample.groupBy("key", "value")
        .count()
        .filter(f"count >= {threshold * fraction}")
    )
    rank = "row_number() OVER (PARTITION BY key ORDER BY count DESC, value) AS rank"
    top_keys = (
        hot_counts.selectExpr("key", "value", rank)
        .filter(f"rank <= {listed_keys + 1}")
        .collect()
    )
    hot_values: dict[str, list[str | None]] = {}
    for key, value, _ in top_keys:
        hot_values.setdefault(key, []).append(value)
    bursts = hot_values.pop("burst", [])
    overflow_cols = tuple(
        key for key, values in hot_values.items() if len(values) > listed_keys
    )
    return HotKeys(hot_values, bool(bursts), overflow_cols)
