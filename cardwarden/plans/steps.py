"""Steps that load feed deliveries into warehouse tables. Each load job runs a subset of them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cardwarden.operators import staging
from cardwarden.operators.current import upsert
from cardwarden.operators.facts import unseen, find_new_rows_bulk
from cardwarden.operators.history import (
    apply_snapshot,
    build_history,
    insert_late_snapshot,
)
from cardwarden.operators.joins import union_all
from cardwarden.operators.sieve import KeyBloomFilter
from cardwarden.operators.spans import ScanHours, hour_bucket_sql, select_least_frequent
from cardwarden.schemas import (
    BLACKLIST_FEED,
    DIMENSIONS,
    BLACKLIST_KEY,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    MASTER_DIMENSIONS,
    OPEN_VERSIONS_PARTITION,
    OPERATION_KEY,
    TERMINALS,
    TRANSACTION_FEED,
    Dimension,
    Partitioning,
    Table,
    quarantine_table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import (
    TEXT_FORMATS,
    UNREADABLE_LINES,
    Feeds,
    filter_by_feed_dates,
)
from cardwarden.storage.warehouse import Load, Version, Warehouse

MAX_BROADCAST_LINES = 5_000_000

# In a current dimension, keys that were new, changed or missing in the last load share a partition.
CHANGED_KEYS_PARTITION = "changed"
BY_CHANGE = Partitioning(
    "keys", f"IF(is_steady, 'steady', '{CHANGED_KEYS_PARTITION}')", gather=False
)


@dataclass(frozen=True)
class LoadStep:
    """A step that loads given days of ``feed`` into ``table`` via ``write(load, raw_rows, days)``.

    If ``after`` is set, this step runs after the step that writes that table.
    """

    feed: Table
    table: Table
    write: Callable[[Load, DataFrame, list[date]], None]
    after: Table | None = None


def run_steps(
    load: Load, feeds: Feeds, steps: Sequence[LoadStep], days: Collection[date]
) -> set[date]:
    """Run the steps concurrently for ``days``, skipping days already loaded into a step's table.

    Returns the days that any step loaded.
    """

    def run_step(step: LoadStep) -> list[date]:
        already_loaded = set(load.loaded_dates(step.table))
        pending_days = [
            day
            for day in feeds.dates(step.feed)
            if day in days and day not in already_loaded
        ]
        if pending_days:
            step.write(
                load,
                filter_by_feed_dates(feeds.read(step.feed), pending_days),
                pending_days,
            )
            load.mark_loaded(step.table, pending_days)
        return pending_days + [
            day
            for dependent in steps
            if dependent.after == step.table
            for day in run_step(dependent)
        ]

    tables = {step.table for step in steps}
    root_tasks = [partial(run_step, step) for step in steps if step.after not in tables]
    loaded_days = set().union(*run_concurrently(load.spark, root_tasks))
    if loaded_days and feeds.file_format in TEXT_FORMATS:
        malformed_lines = union_all(
            feeds.unreadable(feed, loaded_days) for feed in {s.feed for s in steps}
        )
        load.append(
            UNREADABLE_LINES, malformed_lines.exceptAll(load.read(UNREADABLE_LINES))
        )
    return loaded_days


def unloaded_days(
    version: Version, feeds: Feeds, steps: Iterable[LoadStep]
) -> list[date]:
    """Return the delivered days that at least one step has not loaded, in ascending order."""
    loaded_by_feed: dict[Table, set[date]] = {}
    for step in steps:
        days = set(version.loaded_dates(step.table))
        loaded_by_feed[step.feed] = loaded_by_feed.get(step.feed, days) & days

    def find_pending_days(feed: Table) -> set[date]:
        return set(feeds.dates(feed, known=loaded_by_feed[feed])) - loaded_by_feed[feed]

    return sorted(
        set().union(
            *run_concurrently(
                feeds.spark, [partial(find_pending_days, f) for f in loaded_by_feed]
            )
        )
    )


def load_day_by_day(
    warehouse: Warehouse, feeds: Feeds, steps: Sequence[LoadStep]
) -> None:
    """Run the steps for every delivery that is not loaded yet, committing after each day."""
    for day in unloaded_days(warehouse.latest(), feeds, steps):
        with warehouse.load() as load:
            run_steps(load, feeds, steps, {day})


def read_duplicate_candidates(
    version: Version, operations: DataFrame, broadcast_limit: int = MAX_BROADCAST_LINES
) -> DataFrame:
    """Read the stored operations that incoming ones may duplicate, with few false positives.

    Only the hours present in the incoming data are read. Most days have just a few late-arriving
    rows. As long as these total at most ``broadcast_limit`` rows, their days are filtered during
    the scan by a broadcast semi-join on an 8-byte hash per row; the remaining days skip the join.
    """
    stored_days = version.partitions(FACT_TRANSACTIONS)
    if not stored_days:
        return version.read(FACT_TRANSACTIONS)
    incoming_keys = operations.selectExpr(
        "string(to_date(trans_date)) AS day",
        f"{hour_bucket_sql('trans_date')} AS hour",
        "xxhash64(trans_id) AS mark",
    )
    rows_per_day, hours = Counter(), set()
    for day, hour, count in incoming_keys.groupBy("day", "hour").count().collect():
        if day in stored_days:
            rows_per_day[day] += count
            hours.add(hour)
    sparse_days = select_least_frequent(rows_per_day, broadcast_limit)

    id_hashes = broadcast(incoming_keys.filter(col("day").isin(sparse_days)))
    sparse_day_rows = version.read(FACT_TRANSACTIONS, sparse_days).join(
        id_hashes, expr("xxhash64(trans_id) = mark"), "left_semi"
    )
    dense_day_rows = version.read(FACT_TRANSACTIONS, rows_per_day.keys() - sparse_days)
    return sparse_day_rows.unionByName(dense_day_rows).filter(
        ScanHours(frozenset(hours)).covers("trans_date")
    )


def append_operations(load: Load, operations: DataFrame) -> None:
    """Append the typed operations that are not already in the transaction fact table."""
    incoming_rows = operations.select(*FACT_TRANSACTIONS.columns)
    existing_rows = read_duplicate_candidates(load, incoming_rows)
    if load.partitions(FACT_TRANSACTIONS):
        existing_rows = load.stage(existing_rows.select(*OPERATION_KEY), packed=True)
    new_rows = find_new_rows_bulk(
        incoming_rows, existing_rows, OPERATION_KEY, load.stage
    )
    load.append_bulk(FACT_TRANSACTIONS, new_rows, incoming_rows)


def append_blacklist_entries(load: Load, entries: DataFrame) -> None:
    """Append the typed entries that are not already in the blacklist fact table."""
    incoming_rows = entries.select(*FACT_BLACKLIST.columns)
    load.append(
        FACT_BLACKLIST, unseen(incoming_rows, load.read(FACT_BLACKLIST), BLACKLIST_KEY)
    )


def take_transactions(load: Load, raw: DataFrame, days: Collection[date] = ()) -> None:
    """Parse raw rows once, append new operations to the fact table and quarantine invalid rows.

    For complete deliveries, pass their dates as ``days`` so that none is quarantined twice.
    """
    validated_rows = load.stage(staging.validate_transactions(raw), packed=True)
    quarantine = quarantine_table(TRANSACTION_FEED)
    rejected_rows = validated_rows.filter("refused IS NOT NULL").select("refused.*")
    if days:
        rejected_rows = filter_by_feed_dates(
            rejected_rows, set(days).difference(load.loaded_dates(quarantine))
        )
        load.mark_loaded(quarantine, days)
    append_valid = partial(
        append_operations, load, validated_rows.filter("refused.reason IS NULL")
    )
    run_concurrently(
        load.spark, [append_valid, partial(load.append, quarantine, rejected_rows)]
    )


def take_blacklist_entries(load: Load, raw: DataFrame) -> None:
    """Append new entries to the blacklist fact table and quarantine invalid ones."""
    steps = (BLACKLIST_STEP, REJECTED_BLACKLIST_STEP)
    run_concurrently(load.spark, [partial(step.write, load, raw, []) for step in steps])


def apply_snapshots(
    load: Load, raw: DataFrame, days: list[date], dimension: Dimension
) -> None:
    """Merge initial, incremental or late-arriving raw snapshots into an SCD Type 2 history table.

    Closed and new versions are written by one job and committed together.
    """
    table = dimension.history
    applied_days = load.loaded_dates(dimension.history)
    if not applied_days and len(days) > 1:
        load.replace(table, build_history(raw, dimension, days))
        return
    for day in days:
        snapshot = filter_by_feed_dates(raw, [day])
        next_day = min(
            (applied_day for applied_day in applied_days if applied_day > day),
            default=None,
        )
        if next_day:
            corrected_history = insert_late_snapshot(
                load.read(table), snapshot, dimension, day, next_day
            )
            load.replace(table, corrected_history)
        else:
            updated_versions = apply_snapshot(
                load.read(table, {OPEN_VERSIONS_PARTITION}), snapshot, dimension, day
            )
            load.replace(table, updated_versions, {OPEN_VERSIONS_PARTITION})


def apply_changes(load: Load, raw: DataFrame, day: date, dimension: Dimension) -> None:
    """Merge the next snapshot into a history table, reusing the current dimension's changed keys.

    The current dimension must be updated first. Open versions of unchanged keys are carried over
    without a shuffle.
    """
    bloom_filter = KeyBloomFilter.of(
        load.read(dimension.current, {CHANGED_KEYS_PARTITION}),
        dimension.key,
        load.stage,
    )
    open_versions = load.read(dimension.history, {OPEN_VERSIONS_PARTITION})
    snapshot = bloom_filter.keep(raw, dimension.feed.columns[0])
    updated_versions = apply_snapshot(
        bloom_filter.keep(open_versions, dimension.key), snapshot, dimension, day
    )
    unchanged_versions = bloom_filter.others(open_versions, dimension.key)
    load.replace(
        dimension.history,
        unchanged_versions.unionByName(updated_versions),
        {OPEN_VERSIONS_PARTITION},
    )


def _is_one_snapshot_behind(load: Load, days: list[date], dimension: Dimension) -> bool:
    """Return whether the history was in sync until this load added one day to the current table."""
    history = dimension.history
    current = dimension.current
    applied_days = load.loaded_dates(history)
    return (
        len(days) == 1
        and load.last_written_by(history) == load.before.last_written_by(current) > 0
        and load.before.loaded_dates(current) == applied_days
        and load.loaded_dates(current) == applied_days + days
    )


def history_step(dimension: Dimension) -> LoadStep:
    def write(load: Load, raw: DataFrame, days: list[date]) -> None:
        if _is_one_snapshot_behind(load, days, dimension):
            apply_changes(load, raw, days[0], dimension)
        else:
            apply_snapshots(load, raw, days, dimension)

    return LoadStep(dimension.feed, dimension.history, write, after=dimension.current)


def current_step(dimension: Dimension) -> LoadStep:
    def write(load: Load, raw: DataFrame, _: list[date]) -> None:
        table = replace(dimension.current, partitioning=BY_CHANGE)
        last_loaded_day = max(load.loaded_dates(table), default=date.max)
        load.replace(table, upsert(load.read(table), raw, dimension, last_loaded_day))

    return LoadStep(dimension.feed, dimension.current, write)


def quarantine_step(feed: Table, refused: Callable[[DataFrame], DataFrame]) -> LoadStep:
    table = quarantine_table(feed)
    return LoadStep(feed, table, lambda load, raw, _: load.append(table, refused(raw)))


def keyless_step(dimension: Dimension) -> LoadStep:
    return quarantine_step(
        dimension.feed, partial(staging.keyless_rows, dimension=dimension)
    )


OPERATIONS_STEP = LoadStep(TRANSACTION_FEED, FACT_TRANSACTIONS, take_transactions)
BLACKLIST_STEP = LoadStep(
    BLACKLIST_FEED,
    FACT_BLACKLIST,
    lambda load, raw, _: append_blacklist_entries(
        load, staging.valid_blacklist_entries(raw)
    ),
)
REJECTED_TRANSACTIONS_STEP = quarantine_step(
    TRANSACTION_FEED, staging.refused_transactions
)
REJECTED_BLACKLIST_STEP = quarantine_step(
    BLACKLIST_FEED, staging.refused_blacklist_entries
)

STAR_STEPS = (OPERATIONS_STEP, BLACKLIST_STEP, *map(history_step, DIMENSIONS))
MASTER_STEPS = tuple(
    make_step(dimension)
    for dimension in MASTER_DIMENSIONS
    for make_step in (history_step, current_step, keyless_step)
)
ALL_STEPS = (
    OPERATIONS_STEP,
    BLACKLIST_STEP,
    REJECTED_BLACKLIST_STEP,
    history_step(TERMINALS),
    keyless_step(TERMINALS),
    *MASTER_STEPS,
)
