"""End-to-end pipeline from raw feeds to the fraud report: daily, for one date, or as a backfill.

Each run is one warehouse load. Dimensions, facts, quarantine tables, the report, the registry and
the loaded-date markers are committed atomically, so any run can be safely retried.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import date_literal, parse_business_date
from cardwarden.operators.joins import union_all
from cardwarden.plans.registry import (
    audit_tables,
    create_tables,
    refresh_registry,
    row_counts,
)
from cardwarden.plans.report import update_report
from cardwarden.plans.steps import ALL_STEPS, run_steps, unloaded_days
from cardwarden.schemas import (
    BLACKLIST_FEED,
    DAILY_FEEDS,
    FRAUD_REPORT,
    TERMINAL_SNAPSHOTS,
    TRANSACTION_FEED,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

# A day cannot run without these. Cards, accounts and clients keep their last state if missing.
REQUIRED_FEEDS = (TRANSACTION_FEED, TERMINAL_SNAPSHOTS, BLACKLIST_FEED)

QualityGate = Callable[[Load, date], None]


class MissingFeedError(LookupError):
    """Raised when a required feed is missing for a business date."""


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a failure in the recovery drill."""


def missing_feeds(feeds: Feeds, day: date) -> list[str]:
    return [feed.name for feed in REQUIRED_FEEDS if day not in feeds.dates(feed)]


def pending_days(feeds: Feeds, done: Collection[date]) -> list[date]:
    """Return unprocessed days in order, stopping before the first that lacks a required feed."""
    unprocessed_days = [
        day for day in feeds.dates(TERMINAL_SNAPSHOTS) if day not in done
    ]
    ready_days = list(
        takewhile(lambda day: not missing_feeds(feeds, day), unprocessed_days)
    )
    if len(ready_days) < len(unprocessed_days):
        blocked_day = unprocessed_days[len(ready_days)]
        log.warning(
            "%s waits for %s", blocked_day, ", ".join(missing_feeds(feeds, blocked_day))
        )
    return ready_days


def run_pending_days(
    warehouse: Warehouse, feeds: Feeds, gate: QualityGate | None = None
) -> list[date]:
    """Run and commit each pending day and return those days. Writes nothing if none are pending.

    Each run loads all unloaded deliveries up to its date. ``gate`` is called after the day's
    dimensions and facts are written, and can raise to prevent the day from being published.
    """
    latest_version = warehouse.latest()
    unloaded = unloaded_days(latest_version, feeds, ALL_STEPS)
    days = pending_days(feeds, latest_version.loaded_dates(FRAUD_REPORT))
    for day in days:
        _load_and_report(
            warehouse,
            feeds,
            [day],
            day,
            [feed_date for feed_date in unloaded if feed_date < day],
            gate,
        )
    return days


def run_business_date(warehouse: Warehouse, feeds: Feeds, business_date: str) -> date:
    """Run the pipeline for one date, given as ``ddMMyyyy``, ``dd.MM.yyyy`` or ``dd/MM/yyyy``.

    Raises ``ValueError`` for an invalid date and ``MissingFeedError`` for a missing feed, both
    before anything is written.
    """
    day = parse_business_date(business_date)
    feeds = feeds.only(day, DAILY_FEEDS)
    if missing := missing_feeds(feeds, day):
        raise MissingFeedError(f"no delivery of {', '.join(missing)} for {day}")
    _load_and_report(warehouse, feeds, [day], day)
    return day


def backfill(warehouse: Warehouse, feeds: Feeds) -> None:
    """Load all deliveries in one pass, including incomplete days, and build the report once."""
    create_tables(warehouse)
    if days := feeds.all_dates(DAILY_FEEDS):
        _load_and_report(
            warehouse, feeds, days, max(feeds.dates(TRANSACTION_FEED), default=None)
        )


def daily_fraud_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the pending days in order, append each day's new findings, and return the report."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_pending_days(warehouse, Feeds(spark, data_dir))
    return warehouse.read(FRAUD_REPORT)


def run_for_given_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    business_date: str = "01.03.2024",
) -> DataFrame:
    """Run the pipeline for one date and return the report. A missing feed is logged, not raised."""
    warehouse = Warehouse(spark, warehouse_dir)
    try:
        run_business_date(warehouse, Feeds(spark, data_dir), business_date)
    except MissingFeedError as error:
        log.error("nothing was loaded: %s", error)
    return warehouse.read(FRAUD_REPORT)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the warehouse from all deliveries and return its registry with row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(warehouse, Feeds(spark, data_dir))
    return audit_tables(warehouse.latest())


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: fail the daily job mid-run, restart it, and return row counts per day.

    In a scratch warehouse, a failure is injected between the second day's loads and its report.
    The job is then restarted twice from persisted state alone: once to finish, once as a no-op.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark)
    feeds.all_dates(DAILY_FEEDS)
    failure_day = max(pending_days(feeds, done=())[:2], default=None)

    def inject_failure(_: Load, day: date) -> None:
        if day == failure_day:
            raise InjectedFailure(f"stopped before the report of {day}")

    with suppress(InjectedFailure):
        run_pending_days(warehouse, feeds, gate=inject_failure)
    for _ in range(2):
        run_pending_days(Warehouse(spark, warehouse.folder.root), feeds)
    return row_counts_by_run(warehouse)


def row_counts_by_run(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every registered table after each completed run date."""
    version_by_day = {
        max(days): version
        for version in warehouse.versions()
        if (days := version.loaded_dates(FRAUD_REPORT))
    }
    if not version_by_day:
        return warehouse.spark.createDataFrame(
            [], "run_date date, tbl_name string, row_count long"
        )
    return union_all(
        row_counts(version).selectExpr(f"{date_literal(day)} AS run_date", "*")
        for day, version in version_by_day.items()
    )


def _load_and_report(
    warehouse: Warehouse,
    feeds: Feeds,
    days: list[date],
    report_date: date | None,
    late_days: Collection[date] = (),
    gate: QualityGate | None = None,
) -> None:
    """Load and report ``days``. ``late_days`` are also loaded, but not marked as reported."""
    create_tables(warehouse)
    last_day = days[-1]
    with warehouse.load() as load:
        loaded_days = run_steps(load, feeds, ALL_STEPS, {*days, *late_days})
        if gate:
            gate(load, last_day)
        write_report = partial(
            update_report, load, min(loaded_days, default=last_day), report_date
        )
        run_concurrently(
            load.spark, [write_report, partial(refresh_registry, load, last_day)]
        )
        load.mark_loaded(FRAUD_REPORT, days)
    log.info("published the run of %s as version %d", last_day, load.number)
