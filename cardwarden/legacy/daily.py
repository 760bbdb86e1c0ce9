"""Reproduce the legacy SQL job's daily report during a migration.

The legacy job scans the full fact table every day, and its deduplication lets some findings be
appended again on every run. These replays therefore pass all findings through that deduplication
each day, but reuse findings unaffected by the day's data instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import date_literal, start_of_day
from cardwarden.legacy.loads import (
    history_step_as_written,
    build_legacy_operations_step,
)
from cardwarden.legacy.rules import apply_legacy_rules, find_probing_successes
from cardwarden.operators.current import build_current_dimension
from cardwarden.operators.rules import ALL_RULES
from cardwarden.operators.spans import ChangeScope, active_hours
from cardwarden.plans.daily import pending_days
from cardwarden.plans.recheck import (
    CARD_ACTIVITY,
    backdated_hours,
    card_activity,
    star_around,
)
from cardwarden.plans.registry import create_tables, refresh_registry
from cardwarden.plans.star import PointInTimeStar, StoredStar, open_stored_star
from cardwarden.plans.steps import (
    BLACKLIST_STEP,
    REJECTED_BLACKLIST_STEP,
    REJECTED_TRANSACTIONS_STEP,
    LoadStep,
    keyless_step,
    run_steps,
)
from cardwarden.schemas import (
    CLIENTS,
    DAILY_FEEDS,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
)
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Load, Version, Warehouse

# The legacy deduplication key excludes the fraud type.
DEDUP_COLUMNS = ["event_dt", "passport", "fio", "phone"]


def append_legacy_findings(
    load: Load, findings_df: DataFrame, report_date: date
) -> None:
    """Append findings not already in the report, using the legacy deduplication logic.

    Same-day duplicates are retained, findings with a null key column are appended again each day,
    and additional fraud types for an already reported event are dropped.
    """
    new_findings_df = findings_df.join(
        load.read(FRAUD_REPORT), DEDUP_COLUMNS, "left_anti"
    )
    load.append(
        FRAUD_REPORT,
        new_findings_df.selectExpr("*", f"{date_literal(report_date)} AS report_dt"),
    )
    load.mark_loaded(FRAUD_REPORT, [report_date])


def iter_daily_findings(version: Version, days: Iterable[date]) -> Iterator[DataFrame]:
    """Yield all findings for the data received as of each day; ``days`` must be ascending."""
    activity_df = card_activity(version.read(FACT_TRANSACTIONS)).select(
        CARD_ACTIVITY.columns
    )
    activity_df = materialize(activity_df)
    findings_df = start_date = None
    for day in days:
        star = PointInTimeStar(version, day)
        if findings_df is None:
            findings_df = materialize(star.findings(ALL_RULES))
        else:
            owners_df = materialize(star.owners(listing=True))
            is_recent = f"feed_date >= {date_literal(start_date)} OR trans_date >= {start_of_day(start_date)}"
            recent_hours_df = active_hours(
                star.operations().filter(is_recent), "card_num"
            )
            backdated_hours_df = materialize(
                backdated_hours(activity_df, owners_df, start_date)
            )
            scope = ChangeScope.of(
                recent_hours_df.unionByName(backdated_hours_df), "card_num"
            )
            scoped_star = star.narrowed(scope, owners_df)
            findings_df = materialize(
                scope.renewed(findings_df, scoped_star.findings(ALL_RULES), "event_dt")
            )
        yield findings_df
        start_date = day + timedelta(days=1)


def report_append_as_written(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each day's findings from the intended rules, using legacy deduplication."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    version = open_stored_star(spark, data_dir).version
    days = pending_days(feeds, warehouse.latest().loaded_dates(FRAUD_REPORT))
    for day, findings_df in zip(days, iter_daily_findings(version, days)):
        with warehouse.load() as load:
            append_legacy_findings(load, findings_df, day)
    return warehouse.read(FRAUD_REPORT)


def daily_run_as_written(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the full legacy job day by day, including its loads, rules and deduplication.

    The legacy job aborts on a malformed record or a second version of an account. The replay
    instead quarantines the record or stores the version, then continues.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    steps = [
        build_legacy_operations_step(),
        BLACKLIST_STEP,
        *map(history_step_as_written, DIMENSIONS),
        LoadStep(CLIENTS.feed, CLIENTS.current, _replace_current_clients),
        REJECTED_TRANSACTIONS_STEP,
        REJECTED_BLACKLIST_STEP,
        *map(keyless_step, DIMENSIONS),
    ]
    feed_dates = feeds.all_dates(DAILY_FEEDS)
    create_tables(warehouse)
    card_successes_df = None
    for day in pending_days(feeds, warehouse.latest().loaded_dates(FRAUD_REPORT)):
        with warehouse.load() as load:
            run_steps(
                load,
                feeds,
                steps,
                {feed_date for feed_date in feed_dates if feed_date <= day},
            )
            star = StoredStar(load)
            card_successes_df = _update_probing_successes(load, star, card_successes_df)
            null_card_successes_df = find_probing_successes(
                star.operations().filter("card_num IS NULL"), star.hot()
            )
            successes_df = card_successes_df.unionByName(
                null_card_successes_df.select(card_successes_df.columns)
            )
            findings_df = apply_legacy_rules(
                star, load.read(CLIENTS.current), successes_df
            )
            append_legacy_findings(load, findings_df, day)
            refresh_registry(load, day)
    return warehouse.read(FRAUD_REPORT)


def _update_probing_successes(
    load: Load, star: StoredStar, previous_df: DataFrame | None
) -> DataFrame:
    """Refresh probing successes for non-null cards, incrementally if ``previous_df`` is given."""
    columns = ("trans_id", "card_num", "trans_date")
    if previous_df is None:
        transactions_df = star.operations().filter("card_num IS NOT NULL")
        return materialize(
            find_probing_successes(transactions_df, star.hot()).select(*columns)
        )
    scoped_star, scope = star_around(
        load, active_hours(load.written(FACT_TRANSACTIONS), "card_num")
    )
    recomputed_df = find_probing_successes(scoped_star.operations(), star.hot()).select(
        *columns
    )
    return materialize(scope.renewed(previous_df, recomputed_df, "trans_date"))


def _replace_current_clients(load: Load, raw: DataFrame, days: list[date]) -> None:
    """Overwrite current clients with the latest snapshot, matching the legacy truncate-and-load."""
    load.replace(
        CLIENTS.current,
        build_current_dimension(filter_by_feed_dates(raw, days[-1:]), CLIENTS),
    )
