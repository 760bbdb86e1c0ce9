"""Jobs that validate entire feeds, stage the valid rows and quarantine the rejected ones.

Each run overwrites the previous output, so staged and quarantined rows always add up to the input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators import staging
from cardwarden.operators.joins import union_all
from cardwarden.plans.steps import (
    REJECTED_BLACKLIST_STEP,
    REJECTED_TRANSACTIONS_STEP,
    STAR_STEPS,
    LoadStep,
    keyless_step,
)
from cardwarden.schemas import (
    BLACKLIST_FEED,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    TRANSACTION_FEED,
    Dimension,
    Table,
    quarantine_table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from cardwarden.storage.warehouse import Load, Warehouse

STAGED_TRANSACTIONS = Table("STG_TRANSACTIONS", FACT_TRANSACTIONS.fields)
STAGED_BLACKLIST = FACT_BLACKLIST.named("STG_PASSPORT_BLACKLIST")


def conflicts_table(dimension: Dimension) -> Table:
    """Return the quarantine table for conflicting snapshot rows dropped by deduplication."""
    return quarantine_table(dimension.feed).named(
        f"QRN_{dimension.name.upper()}_CONFLICTS"
    )


def stage_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse valid transaction rows into a typed staging table and quarantine the rest."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    valid_rows = staging.valid_transactions(feeds.read(TRANSACTION_FEED))
    with warehouse.load() as load:
        _write_staging(
            load, feeds, STAGED_TRANSACTIONS, valid_rows, REJECTED_TRANSACTIONS_STEP
        )
    return load.read(STAGED_TRANSACTIONS)


def quarantine_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected transaction row with its reason, for correction and redelivery."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        _refresh_quarantine(load, feeds, REJECTED_TRANSACTIONS_STEP)
    return load.read(REJECTED_TRANSACTIONS_STEP.table)


def stage_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse valid blacklist entries into a typed staging table and quarantine the rest."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    valid_rows = staging.valid_blacklist_entries(feeds.read(BLACKLIST_FEED))
    with warehouse.load() as load:
        _write_staging(
            load, feeds, STAGED_BLACKLIST, valid_rows, REJECTED_BLACKLIST_STEP
        )
    return load.read(STAGED_BLACKLIST)


def stage_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the four snapshot feeds, deduplicated by key and day; return reconciliation counts."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load() as load:
        tasks = [
            partial(_stage_dimension, load, feeds, dimension)
            for dimension in DIMENSIONS
        ]
        return union_all(run_concurrently(spark, tasks))


def _stage_dimension(load: Load, feeds: Feeds, dimension: Dimension) -> DataFrame:
    raw = feeds.read(dimension.feed)
    deduplicated_rows = staging.deduplicate_snapshots(raw, dimension)
    _write_staging(
        load, feeds, dimension.staging, deduplicated_rows, keyless_step(dimension)
    )
    conflicting_rows = staging.find_conflicting_rows(
        raw, load.read(dimension.staging), dimension
    )
    load.replace(conflicts_table(dimension), conflicting_rows)
    counts = staging.snapshot_row_counts(raw, dimension)
    return counts.selectExpr(f"'{dimension.name}' AS dimension", "*")


def _write_staging(
    load: Load, feeds: Feeds, table: Table, df: DataFrame, refusals: LoadStep
) -> None:
    tasks = [
        partial(load.replace, table, df),
        partial(_refresh_quarantine, load, feeds, refusals),
    ]
    run_concurrently(load.spark, tasks)


def _refresh_quarantine(load: Load, feeds: Feeds, refusals: LoadStep) -> None:
    """Rebuild a quarantine table, keeping existing rows only for published days not in the feed."""
    table = refusals.table
    days = feeds.dates(refusals.feed)
    published_days = {
        day for step in STAR_STEPS for day in load.loaded_dates(step.table)
    }
    retained_days = published_days.intersection(load.loaded_dates(table)).difference(
        days
    )
    if load.has(table):
        load.replace(table, filter_by_feed_dates(load.read(table), retained_days))
    refusals.write(load, feeds.read(refusals.feed), days)
    load.progress.pop(table.name, None)
    load.mark_loaded(table, [*retained_days, *days])
