"""Fact and dimension loads that exactly reproduce the legacy SQL loader.

The legacy comparisons are not null-safe, which explains most of the behaviour in this module.
Rows are validated and deduplicated by key as in the standard loads. Run these jobs against a
separate warehouse, because they write to the standard table names.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardwarden.functions.times import date_literal, start_of_day
from cardwarden.operators import staging
from cardwarden.operators.history import (
    version_with_end_sql,
    explode_versions,
    live_now,
    next_feed_date_sql,
    group_old_and_new_by_key,
    tracked_state_sql,
)
from cardwarden.operators.joins import union_all
from cardwarden.plans.loads import load_table
from cardwarden.plans.star import DerivedStar
from cardwarden.plans.steps import (
    REJECTED_TRANSACTIONS_STEP,
    LoadStep,
    keyless_step,
    load_day_by_day,
    read_duplicate_candidates,
)
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    MASTER_DIMENSIONS,
    OPEN_END,
    OPEN_VERSIONS_PARTITION,
    OPERATION_KEY,
    TRANSACTION_FEED,
    Dimension,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from cardwarden.storage.warehouse import Load, Warehouse

# The legacy merge updates an existing key if any attribute satisfies its dimension's condition.
MATCH_CONDITIONS = {CARDS: "{0} = old.{0}", ACCOUNTS: "{0} <> old.{0}", CLIENTS: "true"}


def apply_legacy_snapshot(
    open_versions_df: DataFrame, snapshot_df: DataFrame, dimension: Dimension, day: date
) -> DataFrame:
    """Apply a raw snapshot to the open versions using the legacy SCD2 logic.

    Every version starts on the dimension's initial date, so versions overlap. Changes only to or
    from null are not detected. If a key reappears, its tombstone stays open until the next change.
    """
    paired_df = group_old_and_new_by_key(open_versions_df, snapshot_df, dimension).agg(
        expr("max(old) FILTER (WHERE old.deleted_flg = 0) AS active"),
        expr("max(old) FILTER (WHERE old.deleted_flg = 1) AS tombstone"),
        expr("max(new) AS new"),
    )
    has_changed = " OR ".join(
        f"new.{column} <> active.state.{column}" for column in dimension.tracked
    )
    compared_df = paired_df.selectExpr(
        "*",
        f"(active IS NOT NULL AND (new IS NULL OR {has_changed})) IS TRUE AS closes",
        f"""struct(
            IF(new IS NULL, active.state, {tracked_state_sql(dimension, "new.")}) AS state,
            IF(new IS NULL, 1, 0) AS deleted_flg,
            {start_of_day(dimension.first_start or day)} AS effective_from,
            {date_literal(day)} AS feed_date) AS successor""",
    )
    effective_to_sql = (
        f"IF(closes, {start_of_day(day)} - INTERVAL 1 SECOND, {OPEN_END})"
    )
    new_version_sql = (
        "IF(closes OR (active IS NULL AND new IS NOT NULL), successor, NULL)"
    )
    version_exprs = [
        version_with_end_sql("active", effective_to_sql),
        version_with_end_sql("tombstone", effective_to_sql),
        version_with_end_sql(new_version_sql, OPEN_END),
    ]
    return explode_versions(
        compared_df, dimension, f"array({', '.join(version_exprs)})"
    )


def history_step_as_written(dimension: Dimension) -> LoadStep:
    def write(load: Load, snapshot_df: DataFrame, day: date) -> None:
        open_versions_df = load.read(dimension.history, {OPEN_VERSIONS_PARTITION})
        updated_versions_df = apply_legacy_snapshot(
            open_versions_df, snapshot_df, dimension, day
        )
        load.replace(dimension.history, updated_versions_df, {OPEN_VERSIONS_PARTITION})

    return _build_daily_step(dimension.feed, dimension.history, write)


def build_legacy_operations_step() -> LoadStep:
    def write(load: Load, raw_df: DataFrame, _: date) -> None:
        incoming_df = staging.valid_transactions(raw_df)
        existing_df = load.stage(read_duplicate_candidates(load, incoming_df))
        new_df = incoming_df.join(existing_df, list(OPERATION_KEY), "left_anti")
        load.append_bulk(FACT_TRANSACTIONS, new_df, incoming_df)

    return _build_daily_step(TRANSACTION_FEED, FACT_TRANSACTIONS, write)


def fact_append_as_written(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the transaction fact table using legacy deduplication.

    Duplicates within a transaction's first batch are retained, and a row with any null is
    appended every time it is received.
    """
    steps = [build_legacy_operations_step(), REJECTED_TRANSACTIONS_STEP]
    return load_table(spark, data_dir, warehouse_dir, steps)


def scd2_clients_as_written(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the legacy SCD2 client history, including overlapping versions and open tombstones."""
    steps = [history_step_as_written(CLIENTS), keyless_step(CLIENTS)]
    return load_table(spark, data_dir, warehouse_dir, steps).drop("feed_date")


def compare_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys with an incorrect current state in the legacy history, to fix during migration.

    The ``issue`` is ``stale_values`` when a change to or from null was missed, and
    ``open_tombstone`` when a reinserted key is still also marked as deleted.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    load_day_by_day(
        warehouse,
        feeds,
        [history_step_as_written(dimension) for dimension in DIMENSIONS],
    )
    latest_version = warehouse.latest()
    legacy_open_dfs = [
        latest_version.read(dimension.history, {OPEN_VERSIONS_PARTITION})
        for dimension in DIMENSIONS
    ]
    return union_all(
        map(
            _find_mismatched_keys,
            DIMENSIONS,
            legacy_open_dfs,
            DerivedStar(feeds).histories(DIMENSIONS),
        )
    )


def scd1_matches_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy SCD1 merge's inserts, updates and missed changes per snapshot."""
    feeds = Feeds(spark, data_dir)
    tasks = [
        partial(_count_merge_outcomes, feeds, dimension)
        for dimension in MASTER_DIMENSIONS
    ]
    return union_all(run_concurrently(spark, tasks))


def _find_mismatched_keys(
    dimension: Dimension, older_open: DataFrame, history: DataFrame
) -> DataFrame:
    state_sql = tracked_state_sql(dimension)
    current_df = live_now(history).selectExpr(dimension.key, f"{state_sql} AS actual")
    compared_df = older_open.join(current_df, dimension.key).selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{dimension.key} AS business_key",
        f"""CASE WHEN deleted_flg = 1 THEN 'open_tombstone'
            WHEN NOT ({state_sql} <=> actual) THEN 'stale_values' END AS issue""",
    )
    return compared_df.filter("issue IS NOT NULL")


def _count_merge_outcomes(feeds: Feeds, dimension: Dimension) -> DataFrame:
    raw_df = feeds.read(dimension.feed)
    attributes_sql = f"struct({', '.join(dimension.attributes)})"
    window_sql = f"OVER (PARTITION BY {dimension.key} ORDER BY feed_date)"
    in_previous_snapshot = f"lag({next_feed_date_sql(feeds.dates(dimension.feed))}) {window_sql} = feed_date"
    match_condition = " OR ".join(
        map(MATCH_CONDITIONS[dimension].format, dimension.attributes)
    )
    outcomes_df = (
        staging.deduplicate_snapshots(raw_df, dimension)
        .selectExpr(
            "*",
            f"IF({in_previous_snapshot}, lag({attributes_sql}) {window_sql}, NULL) AS old",
        )
        .selectExpr(
            "feed_date",
            f"""CASE WHEN old IS NULL THEN 'not_matched' WHEN {match_condition} THEN 'matched'
                WHEN NOT (old <=> {attributes_sql}) THEN 'missed' END AS outcome""",
        )
    )
    missing_key_df = staging.keyless_rows(raw_df, dimension).selectExpr(
        "feed_date", "reason AS outcome"
    )
    outcome_names = ("not_matched", "matched", "missed")
    return (
        outcomes_df.unionByName(missing_key_df)
        .groupBy(lit(dimension.name).alias("dimension"), "feed_date")
        .agg(
            *[expr(f"count_if(outcome = '{name}') AS {name}") for name in outcome_names]
        )
    )


def _build_daily_step(
    feed: Table, table: Table, write: Callable[[Load, DataFrame, date], None]
) -> LoadStep:
    def write_daily_batches(load: Load, raw_df: DataFrame, days: list[date]) -> None:
        for day in days:
            write(load, filter_by_feed_dates(raw_df, [day]), day)

    return LoadStep(feed, table, write_daily_batches)
