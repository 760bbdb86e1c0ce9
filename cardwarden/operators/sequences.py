"""Time-ordered window calculations that never send all rows of a hot key to one task.

A plain window partitioned by card would send a pooled card, with a third of all operations, to a
single task. These operators partition by time slot instead, with exact results across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cardwarden.functions.times import seconds_between, time_bucket
from cardwarden.operators.skew import HotKeys

SLOT_SECONDS = 300
RANGES_PER_CORE = 8


class Neighbour(NamedTuple):
    """A lead (positive ``offset``) or lag (negative ``offset``) of ``column``."""

    column: str
    offset: int

    def sql(self, window: str) -> str:
        lead_or_lag = (
            f"{'lead' if self.offset > 0 else 'lag'}({self.column}, {abs(self.offset)})"
        )
        return f"IF({self.column} IS NULL, NULL, {lead_or_lag} IGNORE NULLS {window})"


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    neighbours: Mapping[str, Neighbour],
    hot: HotKeys,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns per key, regardless of the time gap between rows.

    ``order[0]`` must be a timestamp. Rows with a null ``column`` are skipped in that column's
    sequence and get a null result. Regular keys use one window; hot keys are split into slots.
    """
    window_args = {"key": key, "order": order, "neighbours": neighbours}
    find_by_slot = partial(
        neighbours_by_slot, **window_args, slot_seconds=choose_slot_seconds(hot)
    )
    return hot.apart(rows, key, partial(neighbours_by_key, **window_args), find_by_slot)


def choose_slot_seconds(hot: HotKeys) -> int | None:
    """Return the slot duration for these hot keys, or None if bursts require range partitioning."""
    return None if hot.in_bursts else SLOT_SECONDS


def neighbours_by_key(
    rows: DataFrame, key: str, order: Sequence[str], neighbours: Mapping[str, Neighbour]
) -> DataFrame:
    """Compute ``with_neighbours`` for keys whose rows are known to fit in one task."""
    window = f"OVER (PARTITION BY {key} ORDER BY {', '.join(order)})"
    return rows.selectExpr(
        "*",
        *[
            f"{neighbour.sql(window)} AS {name}"
            for name, neighbour in neighbours.items()
        ],
    )


def neighbours_by_slot(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    neighbours: Mapping[str, Neighbour],
    slot_seconds: int | None,
    *,
    has_ties: bool = True,
) -> DataFrame:
    """Compute ``with_neighbours`` for keys with any number of rows.

    The first window is partitioned by key and time slot. It resolves all but the few rows at slot
    boundaries, whose missing neighbours are boundary rows of other slots. A second window over the
    boundary rows resolves those. Its size is bounded by the time range, not the key's row count.

    Without ``slot_seconds``, the slots are evenly sized range partitions of the sort order. This
    costs an extra shuffle, but can split even rows that share the same second.

    If the ordering has no ties, the boundary rows of time slots are deterministic, so only those
    are shuffled for the second window.
    """
    window_spec = f"PARTITION BY {key}, _slot ORDER BY {', '.join(order)}"
    # The boundary window breaks ties the same way as the first window.
    window = f"OVER ({window_spec})"
    boundary_window = f"OVER ({window_spec}, _place)"
    max_offsets: dict[str, int] = {}
    for column, offset in neighbours.values():
        max_offsets[column] = max(abs(offset), max_offsets.get(column, 0))
    is_boundary = " OR ".join(
        f"({column} IS NOT NULL AND {Neighbour(column, offset).sql(window)} IS NULL)"
        for column, max_offset in max_offsets.items()
        for offset in (-max_offset, max_offset)
    )
    slot_results = _assign_slots(rows, key, order, slot_seconds).selectExpr(
        *rows.columns,
        *[
            f"{neighbour.sql(window)} AS {name}"
            for name, neighbour in neighbours.items()
        ],
        f"IF({is_boundary}, NULL, _slot) AS _slot",
        f"row_number() {window} AS _place",
    )
    coalesce_exprs = [
        f"coalesce({name}, {neighbour.sql(boundary_window)}) AS {name}"
        for name, neighbour in neighbours.items()
    ]
    if has_ties or not slot_seconds:
        return slot_results.selectExpr(*rows.columns, *coalesce_exprs)
    boundary_rows = slot_results.filter("_slot IS NULL").selectExpr(
        *rows.columns, *coalesce_exprs
    )
    return (
        slot_results.filter("_slot IS NOT NULL")
        .select(boundary_rows.columns)
        .unionByName(boundary_rows)
    )


def backward_fill(
    rows: DataFrame, key: str, order: Sequence[str], column: str, hot: HotKeys
) -> DataFrame:
    """Fill nulls in ``column`` with the key's next non-null value. Requires a total ordering.

    Hot keys are filled per slot first. Only each slot's trailing null rows and first non-null row
    go through a second window across the whole key.
    """
    descending_order = ", ".join(f"{name} DESC" for name in order)
    other_cols = [name for name in rows.columns if name != column]

    def build_fill_sql(partition_by: str) -> str:
        return f"last({column}, true) OVER (PARTITION BY {partition_by} ORDER BY {descending_order})"

    def fill_by_key(df: DataFrame) -> DataFrame:
        return df.selectExpr(*other_cols, f"{build_fill_sql(key)} AS {column}")

    def fill_by_slot(df: DataFrame) -> DataFrame:
        slot_key = f"{key}, _slot"
        running_count = f"count({column}) OVER (PARTITION BY {slot_key} ORDER BY {', '.join(order)})"
        is_boundary = f"{build_fill_sql(slot_key)} IS NULL OR ({column} IS NOT NULL AND {running_count} = 1)"
        slot_results = _assign_slots(
            df, key, order, choose_slot_seconds(hot)
        ).selectExpr(
            *other_cols,
            f"{build_fill_sql(slot_key)} AS {column}",
            f"IF({is_boundary}, NULL, _slot) AS _slot",
        )
        return slot_results.selectExpr(
            *other_cols, f"{build_fill_sql(slot_key)} AS {column}"
        )

    return hot.apart(rows, key, fill_by_key, fill_by_slot)


def with_overlapping_slots(
    rows: DataFrame, time_col: str, lookback_seconds: int, slot_seconds: int
) -> DataFrame:
    """Assign rows to time slots, replicating the preceding ``lookback_seconds`` into each slot.

    Adds ``second`` (Unix timestamp), ``slot`` and ``is_copy``. A window partitioned by a key and
    ``slot`` then covers the full lookback of every row that is not a copy.
    """
    own_slot = f"floor(second / {slot_seconds})"
    last_slot = f"floor((second + {lookback_seconds}) / {slot_seconds})"
    return (
        rows.selectExpr("*", f"unix_timestamp({time_col}) AS second")
        .selectExpr("*", f"explode(sequence({own_slot}, {last_slot})) AS slot")
        .selectExpr("*", f"slot <> {own_slot} AS is_copy")
    )


def rolling_sum_sql(value_expr: str, keys: Sequence[str], window_seconds: int) -> str:
    """Build SQL for a rolling sum over ``window_seconds`` (inclusive), ordered by ``second``.

    Subtracting two cumulative sums takes a single pass regardless of how many rows the window
    holds, whereas a sliding frame would sum the whole window again for every row.
    """
    frame = f"PARTITION BY {', '.join(keys)} ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING"
    cumulative_sum = f"sum({value_expr}) OVER ({frame} AND CURRENT ROW)"
    sum_before_window = (
        f"sum({value_expr}) OVER ({frame} AND {window_seconds + 1} PRECEDING)"
    )
    return f"({cumulative_sum} - coalesce({sum_before_window}, 0))"


def with_episode(
    periods: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Sessionize periods per key, starting a new ``episode`` after more than ``gap`` idle seconds.

    The number of periods per key must be bounded by the time range. Pre-aggregate events by
    ``time_bucket(time, gap)``, since all events in one such bucket belong to the same episode.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start}, {end}"
    max_previous_end = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = periods.selectExpr(
        "*", f"{seconds_between(max_previous_end, start)} > {gap} AS _starts"
    )
    return flagged.selectExpr(
        *periods.columns, f"count_if(_starts) OVER ({window_spec}) AS episode"
    )


def _assign_slots(
    rows: DataFrame, key: str, order: Sequence[str], slot_seconds: int | None
) -> DataFrame:
    if slot_seconds:
        return rows.selectExpr("*", f"{time_bucket(order[0], slot_seconds)} AS _slot")
    num_partitions = RANGES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(num_partitions, key, *order).withColumn(
        "_slot", spark_partition_id()
    )
