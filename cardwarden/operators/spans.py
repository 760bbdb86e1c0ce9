"""Restrict incremental processing to the key-hours that new data can affect.

A key-hour is a row with a key and an ``hour`` since the Unix epoch. No rule looks back more than an
hour, so a change only affects findings through the next hour, and those depend on nothing before
the previous hour. Only whole hours are dropped, so operations on either side of a gap are more
than an hour apart and cannot produce a false positive.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwarden.functions.times import HOUR, time_bucket

EPOCH = datetime(1970, 1, 1)
ONE_HOUR = timedelta(hours=1)
EPOCH_HOUR_RANGE = range(
    (datetime.min - EPOCH) // ONE_HOUR, (datetime.max - EPOCH) // ONE_HOUR + 1
)

# Maximum number of time ranges in a scan predicate.
MAX_SCAN_RANGES = 8

# Maximum number of changes tracked at key level, which bounds the broadcast size.
BROADCAST_CHANGES = 500_000


@dataclass(frozen=True)
class ScanHours:
    """Distinct hours across all keys, used to prune scans. The date range bounds their number."""

    hours: frozenset[int]

    @classmethod
    def of(cls, hours: DataFrame) -> ScanHours:
        return cls(
            frozenset(row.hour for row in hours.select("hour").distinct().collect())
        )

    @property
    def days(self) -> set[str]:
        """The names of the day partitions."""
        return {str(start.date()) for start in self._starts()}

    def widened(self) -> ScanHours:
        return ScanHours(
            frozenset(hour + step for hour in self.hours for step in (-1, 0, 1))
        )

    def covers(self, first: str, last: str | None = None) -> str:
        """Build a Parquet pushdown predicate for timestamps or periods that overlap these hours.

        The predicate may also match rows outside the hours.
        """
        starts = self._starts()
        if not starts:
            return "false"
        largest_gaps = nlargest(
            MAX_SCAN_RANGES - 1, pairwise(starts), key=lambda gap: gap[1] - gap[0]
        )
        bounds = [
            starts[0],
            *(bound for gap in sorted(largest_gaps) for bound in gap),
            starts[-1],
        ]
        return " OR ".join(
            f"{last or first} >= TIMESTAMP_NTZ '{start}' "
            f"AND {first} <= TIMESTAMP_NTZ '{end.replace(minute=59, second=59)}'"
            for start, end in zip(bounds[::2], bounds[1::2])
        )

    def _starts(self) -> list[datetime]:
        return [
            EPOCH + hour * ONE_HOUR
            for hour in sorted(self.hours)
            if hour in EPOCH_HOUR_RANGE
        ]


@dataclass(frozen=True)
class ChangeScope:
    """The key-hours changed by a load, used to filter rows without a shuffle.

    Hours with the fewest changes are tracked per key in ``keyed``. The rest are listed in ``whole``
    and treated as changed for every key, since filtering them by key would shuffle more data than
    reprocessing them in full.
    """

    key: str
    keyed: DataFrame
    whole: frozenset[int]
    reach: ScanHours

    @classmethod
    def of(cls, hours: DataFrame, key: str) -> ChangeScope:
        """Build a scope from key-hours. ``hours`` may have duplicates and is read more than once."""
        change_counts = dict(hours.groupBy("hour").count().collect())
        sparse_hours = select_least_frequent(change_counts, BROADCAST_CHANGES)
        changed_hours = frozenset(change_counts)
        key_hours = hours.filter(_hour_in_sql("hour", sparse_hours))
        return cls(
            key,
            key_hours,
            changed_hours - sparse_hours,
            ScanHours(changed_hours).widened(),
        )

    def keep(
        self, rows: DataFrame, time_col: str, steps: Collection[int] = (-1, 0, 1)
    ) -> DataFrame:
        """Return the rows whose hour is offset from a changed hour by any of ``steps``."""
        return filter_by_key_hours(
            rows, self.keyed, self.key, time_col, steps, self.whole
        )

    def renewed(
        self, before: DataFrame, recomputed: DataFrame, time_col: str
    ) -> DataFrame:
        """Replace the findings in ``before`` with ``recomputed`` ones for all affected hours."""
        stale, current = (
            self.keep(rows, time_col, (0, 1)) for rows in (before, recomputed)
        )
        return before.exceptAll(stale).unionByName(current)


def select_least_frequent(counts: Mapping, limit: int) -> set:
    """Return the least frequent values whose cumulative count is at most ``limit``."""
    sorted_values = sorted(counts, key=counts.get)
    running_totals = accumulate(counts[value] for value in sorted_values)
    return {
        value for value, total in zip(sorted_values, running_totals) if total <= limit
    }


def hour_bucket_sql(time_col: str) -> str:
    return time_bucket(time_col, HOUR)


def active_hours(operations: DataFrame, key: str) -> DataFrame:
    """Return the key and hour of each operation with a non-null key, without deduplicating."""
    keyed_operations = operations.filter(f"{key} IS NOT NULL")
    return keyed_operations.selectExpr(key, f"{hour_bucket_sql('trans_date')} AS hour")


def filter_by_key_hours(
    rows: DataFrame,
    hours: DataFrame,
    key: str,
    time_col: str,
    steps: Collection[int] = (0,),
    global_hours: Collection[int] = (),
) -> DataFrame:
    """Return the rows offset by any of ``steps`` from their key's ``hours`` or ``global_hours``.

    ``steps`` are hour offsets from -1 to 1. Rows with a null key are dropped.

    ``hours`` must be small, as in a ``ChangeScope``. It is broadcast as one row per key hash and
    day, with a bitmask of that day's hours and the two adjacent ones. Keys with colliding hashes
    share their hours, which only keeps a few extra rows, each with its context.
    """
    days_sql = (
        "explode(sequence(int(floor((hour - 1) / 24)), int(floor((hour + 1) / 24))))"
    )
    hour_masks = (
        hours.selectExpr(f"hash({key}) AS _key", "hour", f"{days_sql} AS _day")
        .groupBy("_key", "_day")
        .agg(expr("bit_or(shiftleft(1, int(hour - 24 * _day + 1))) AS _hours"))
    )
    hour_sql = hour_bucket_sql(time_col)
    step_mask = sum(1 << (1 - step) for step in steps)
    join_condition = expr(f"hash({key}) = _key AND int(floor({hour_sql} / 24)) = _day")
    in_global_hours = _hour_in_sql(
        hour_sql, {hour + step for hour in global_hours for step in steps}
    )
    in_key_hours = f"(shiftright(_hours, int(pmod({hour_sql}, 24))) & {step_mask}) <> 0"
    joined = rows.filter(f"{key} IS NOT NULL").join(
        broadcast(hour_masks), join_condition, "left"
    )
    return joined.filter(f"{in_global_hours} OR {in_key_hours}").drop(
        *hour_masks.columns
    )


def _hour_in_sql(hour_sql: str, hours: Collection[int]) -> str:
    return f"{hour_sql} IN ({', '.join(map(str, sorted(hours)))})" if hours else "false"
