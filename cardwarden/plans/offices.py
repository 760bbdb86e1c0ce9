"""Pipeline from the offices' drop folders to the fraud report, with no intermediate feed tables.

Load progress is tracked per file rather than per date. Each file is loaded exactly once, even if
its date was processed long ago, and offices load independently. Source files are not moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.times import date_literal, parse_business_date
from cardwarden.operators.rules import ALL_RULES, violated_rules_sql
from cardwarden.plans.daily import MissingFeedError, backfill
from cardwarden.plans.ingest import (
    BLACKLIST_FILES,
    FILE_FEEDS,
    LOADED_FILES,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    FileFeed,
    ingest_dated_files,
    filter_unloaded_files,
)
from cardwarden.plans.office_terminals import apply_sheets
from cardwarden.plans.registry import create_tables, refresh_registry
from cardwarden.plans.report import update_report
from cardwarden.plans.steps import (
    MASTER_STEPS,
    append_blacklist_entries,
    append_operations,
    run_steps,
    unloaded_days,
)
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    INBOX_FILES,
    OPERATION_FIELDS,
    OPERATION_KEY,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources import inbox
from cardwarden.sources.feeds import Feeds, collect_distinct_days
from cardwarden.storage.files import WorkFolder
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import STAGING_DIR, Load, Warehouse

IS_READY = "status = 'ready'"
IS_COMPLETE = "status IN ('ready', 'done')"

# Each file feed paired with the function that loads its typed rows.
FEED_LOADERS = (
    (TRANSACTION_FILES, append_operations),
    (TERMINAL_FILES, apply_sheets),
    (BLACKLIST_FILES, append_blacklist_entries),
)

# Records the run that loaded each operation (null event_type) and the runs that flagged it.
AUDIT_TRAIL = Table(
    "AUD_OPERATION_RUNS", (*OPERATION_FIELDS, "event_type string", "run_day date")
)

AuditHook = Callable[[Load, DataFrame, date], None]


def inbox_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness status and load order of each date in each office's drop folder."""
    return inbox.pending_batches(Feeds(spark, data_dir).read(INBOX_FILES))


def inbox_archive_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file in a ready batch an unused archive name to move it to after loading."""
    files = Feeds(spark, data_dir).read(INBOX_FILES)
    return inbox.plan_archive_moves(
        files, inbox.pending_batches(files).filter(IS_READY)
    )


def inbox_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the report from the files of all ready batches, without waiting for late offices."""
    master = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    files = master.read(INBOX_FILES)
    ready_batches = inbox.pending_batches(files).filter(IS_READY)
    with decoded_feeds(
        warehouse, master, inbox.get_batch_files(files, ready_batches)
    ) as feeds:
        backfill(warehouse, feeds)
    return warehouse.read(FRAUD_REPORT)


def inbox_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly runs by arrival date; return when each operation was loaded and flagged."""
    master = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    files = master.read(INBOX_FILES)
    for day in collect_distinct_days(files, "arrived_at"):
        arrived_files = files.filter(f"to_date(arrived_at) <= {date_literal(day)}")
        run_drop_folders(warehouse, master, arrived_files, day, _append_audit_trail)
    runs_by_operation = warehouse.read(AUDIT_TRAIL).groupBy(*OPERATION_KEY)
    return runs_by_operation.agg(
        expr("min(run_day) AS loaded_on"),
        expr(
            "nullif(array_join(array_sort(collect_set(event_type)), ','), '') AS event_types"
        ),
        expr("min(run_day) FILTER (WHERE event_type IS NOT NULL) AS flagged_on"),
    )


def run_drop_folders(
    warehouse: Warehouse,
    master: Feeds,
    files: DataFrame,
    run_day: date | None = None,
    audit: AuditHook | None = None,
) -> list[date]:
    """Load new files from complete batches, update the report and return the dates loaded.

    ``master`` supplies cards, accounts and clients. Findings are dated ``run_day``, which defaults
    to the latest business date loaded. ``audit`` is called with the load and its flagged
    operations before the commit. Nothing is written if there are no new files.
    """
    batch_files = inbox.get_batch_files(
        files, inbox.pending_batches(files).filter(IS_COMPLETE)
    )
    return _run_files(warehouse, master, batch_files, run_day, audit)


def list_pending_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the ``file_path`` and batch ``status`` of each inbox file not yet loaded."""
    unloaded_files = filter_unloaded_files(
        warehouse.latest(), inbox.parse_feed_paths(files).filter("folder = 'inbox'")
    )
    files_with_status = unloaded_files.join(
        inbox.pending_batches(files), ["office", "feed_date"]
    )
    return files_with_status.select("file_path", "status")


def run_drop_folders_for_date(
    warehouse: Warehouse, master: Feeds, files: DataFrame, business_date: str
) -> date:
    """Parse ``business_date`` and load its new inbox files, even from incomplete batches."""
    day = parse_business_date(business_date)
    inbox_files = inbox.parse_feed_paths(files).filter(
        f"folder = 'inbox' AND feed_date = {date_literal(day)}"
    )
    available_feeds = {
        row.feed for row in inbox_files.select("feed").distinct().collect()
    }
    if missing_feeds := [
        feed for feed in inbox.EXTENSIONS if feed not in available_feeds
    ]:
        raise MissingFeedError(f"no file of {', '.join(missing_feeds)} for {day}")
    _run_files(warehouse, master, inbox_files)
    return day


@contextmanager
def decoded_feeds(
    warehouse: Warehouse, master: Feeds, files: DataFrame
) -> Iterator[Feeds]:
    """Yield feeds whose transactions, terminals and blacklist are the valid rows of ``files``.

    ``files`` is a listing parsed by ``parse_feed_paths``. Each file is decoded once, and rejected
    rows overwrite the quarantine partitions for the same dates. An empty blacklist still counts
    as delivered, since it can legitimately be empty at the start of a month.
    """
    spark = warehouse.spark
    file_listing = files.select(*INBOX_FILES.columns)
    days = collect_distinct_days(files, "feed_date")
    with WorkFolder(spark, warehouse.folder.path(STAGING_DIR)) as work_dir:
        with warehouse.load() as load:

            def decode_feed(source: FileFeed) -> DataFrame:
                records = materialize(
                    source.records(file_listing), work_dir.path(source.prefix)
                )
                rejected_rows = records.filter("reason IS NOT NULL")
                load.replace(source.quarantine, rejected_rows, set(map(str, days)))
                return records.filter("reason IS NULL").select(*source.feed.columns)

            decoded_dfs = run_concurrently(
                spark, [partial(decode_feed, source) for source in FILE_FEEDS]
            )
        feeds = master
        for source, df in zip(FILE_FEEDS, decoded_dfs):
            feeds = feeds.replacing(
                source.feed, df, days if source is BLACKLIST_FILES else None
            )
        yield feeds


def _run_files(
    warehouse: Warehouse,
    master: Feeds,
    files: DataFrame,
    run_day: date | None = None,
    audit: AuditHook | None = None,
) -> list[date]:
    files = filter_unloaded_files(warehouse.latest(), files)
    days = collect_distinct_days(files, "feed_date")
    if not days:
        return []
    create_tables(warehouse)
    with warehouse.load() as load:
        pending_files = load.stage(files)

        def ingest_feed(
            source: FileFeed, loader: Callable[[Load, DataFrame], None]
        ) -> None:
            loader(
                load,
                ingest_dated_files(
                    load, source, pending_files.filter(f"feed = '{source.prefix}'")
                ),
            )

        def ingest_master_data() -> None:
            run_steps(
                load, master, MASTER_STEPS, unloaded_days(load, master, MASTER_STEPS)
            )

        ingest_tasks = [
            partial(ingest_feed, *feed_loader) for feed_loader in FEED_LOADERS
        ]
        run_concurrently(
            load.spark,
            [
                *ingest_tasks,
                ingest_master_data,
                partial(load.append, LOADED_FILES, pending_files),
            ],
        )
        for table in (FACT_TRANSACTIONS, FRAUD_REPORT):
            load.mark_loaded(table, days)
        run_day = run_day or load.loaded_dates(FRAUD_REPORT)[-1]
        update_report(load, None, run_day, audit)
        refresh_registry(load, run_day)
    return days


def _append_audit_trail(load: Load, flagged: DataFrame, run_day: date) -> None:
    loaded_keys = load.written(FACT_TRANSACTIONS).select(*OPERATION_KEY)
    event_type_sql = f"explode({violated_rules_sql(ALL_RULES)}) AS event_type"
    events = flagged.selectExpr(*OPERATION_KEY, event_type_sql)
    audit_rows = loaded_keys.unionByName(events, allowMissingColumns=True)
    load.append(
        AUDIT_TRAIL, audit_rows.selectExpr("*", f"{date_literal(run_day)} AS run_day")
    )
