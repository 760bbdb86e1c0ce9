"""Jobs that incrementally load a single fact or dimension table, one business day at a time.

Each job resumes after the last day it committed to ``warehouse_dir`` and returns the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.operators.history import change_feed
from cardwarden.operators.joins import union_all
from cardwarden.plans.star import open_star
from cardwarden.plans.steps import (
    BLACKLIST_STEP,
    OPERATIONS_STEP,
    REJECTED_BLACKLIST_STEP,
    LoadStep,
    current_step,
    history_step,
    keyless_step,
    load_day_by_day,
    run_steps,
)
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse


def load_transaction_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each day's transactions to the fact table exactly once, even if resent or late."""
    return load_table(spark, data_dir, warehouse_dir, [OPERATIONS_STEP])


def load_blacklist_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the month-to-date blacklist deliveries into a permanent, deduplicated fact table."""
    return load_table(
        spark, data_dir, warehouse_dir, [BLACKLIST_STEP, REJECTED_BLACKLIST_STEP]
    )


def scd1_merge_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each card snapshot into the current card dimension."""
    return _load_current(spark, data_dir, warehouse_dir, CARDS)


def scd1_merge_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each account snapshot into the current account dimension."""
    return _load_current(spark, data_dir, warehouse_dir, ACCOUNTS)


def scd1_merge_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each client snapshot into the current client dimension."""
    return _load_current(spark, data_dir, warehouse_dir, CLIENTS)


def scd2_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 history of each card's account."""
    return _load_history(spark, data_dir, warehouse_dir, CARDS)


def scd2_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 history of each account's client and contract end date."""
    return _load_history(spark, data_dir, warehouse_dir, ACCOUNTS)


def scd2_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 history of each client's name, birth date, passport and phone."""
    return _load_history(spark, data_dir, warehouse_dir, CLIENTS)


def scd2_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD2 history of each terminal's type, city and address."""
    return _load_history(spark, data_dir, warehouse_dir, TERMINALS)


def scd2_late_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the second account snapshot last, as a late arrival, and flag corrected versions."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    steps = [history_step(ACCOUNTS), keyless_step(ACCOUNTS)]
    days = feeds.dates(ACCOUNTS.feed)
    for batch_days in (days[:1] + days[2:], days[1:2]):
        with warehouse.load() as load:
            run_steps(load, feeds, steps, batch_days)
    return mark_corrections(
        load.read(ACCOUNTS.history), load.before.read(ACCOUNTS.history)
    )


def mark_corrections(history: DataFrame, previous_history: DataFrame) -> DataFrame:
    """Return the SCD2 versions, flagging those not in ``previous_history`` as ``corrected``."""
    columns = history.drop("feed_date").columns
    combined = history.selectExpr(*columns, "true AS is_now").unionByName(
        previous_history.selectExpr(*columns, "false AS is_now")
    )
    versions = combined.groupBy(*columns).agg(
        expr("max(is_now) AS is_now"), expr("min(is_now) AS corrected")
    )
    return versions.filter("is_now").drop("is_now")


def dimension_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension's inserted, updated and deleted keys between consecutive snapshots."""
    histories = open_star(spark, data_dir).histories(DIMENSIONS)
    return union_all(map(change_feed, histories, DIMENSIONS))


def load_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    steps: Sequence[LoadStep],
) -> DataFrame:
    """Run the steps for all pending days and return the first step's target table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_day_by_day(warehouse, Feeds(spark, data_dir), steps)
    return warehouse.read(steps[0].table)


def _load_current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    steps = [current_step(dimension), keyless_step(dimension)]
    return load_table(spark, data_dir, warehouse_dir, steps)


def _load_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    steps = [history_step(dimension), keyless_step(dimension)]
    return load_table(spark, data_dir, warehouse_dir, steps).drop("feed_date")
