"""The cumulative, append-only fraud report, with one row per event and fraud type.

Daily updates are incremental: rules are evaluated only for operations that the day's deliveries
could affect, with the same result as rechecking the entire fact table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import date_literal
from cardwarden.operators.facts import unseen
from cardwarden.operators.rules import ALL_RULES, any_violation_sql, findings
from cardwarden.plans.recheck import CARD_ACTIVITY, affected_star, card_activity
from cardwarden.plans.star import StarSchema, StoredStar, open_star
from cardwarden.schemas import (
    DIMENSIONS,
    EVENT_KEY,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
)
from cardwarden.session import run_concurrently
from cardwarden.storage.warehouse import Load, Version, Warehouse

REPORT_INPUTS = (
    *(dim.history for dim in DIMENSIONS),
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
)


def build_fraud_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate all four rules on the full dataset and append new findings to the report."""
    star = open_star(spark, data_dir)
    findings_df, report_date = run_concurrently(
        spark, [partial(star.findings, ALL_RULES), star.today]
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        load.append(
            FRAUD_REPORT,
            build_new_report_rows(findings_df, load.read(FRAUD_REPORT), report_date),
        )
    return load.read(FRAUD_REPORT)


def build_new_report_rows(
    findings_df: DataFrame, report_df: DataFrame, report_date: date | None
) -> DataFrame:
    """Return the distinct events not yet in the report, using null-safe key comparison."""
    new_events = unseen(findings_df.select(*EVENT_KEY), report_df, EVENT_KEY)
    return new_events.selectExpr("*", f"{date_literal(report_date)} AS report_dt")


def update_report(
    load: Load,
    since: date | None,
    report_date: date | None,
    audit: Callable[[Load, DataFrame, date], None] | None = None,
) -> StarSchema:
    """Append a load's new findings and return the subset of the star schema that was checked.

    When loading complete days, pass the earliest as ``since``. ``audit`` receives the checked
    operations that violate a rule, with their flags, so it need not re-evaluate the rules.
    """
    if _is_report_up_to_date(load.before):
        star = affected_star(load, since)
        report_df = load.read(FRAUD_REPORT, star.days)
        write_card_activity = partial(
            load.append, CARD_ACTIVITY, card_activity(load.written(FACT_TRANSACTIONS))
        )
    else:
        star, report_df = StoredStar(load), load.read(FRAUD_REPORT)
        write_card_activity = partial(
            load.replace, CARD_ACTIVITY, card_activity(star.operations())
        )

    def append_findings() -> None:
        flagged = star.screened(load.stage).flagged(ALL_RULES)
        if audit:
            flagged = load.stage(flagged.filter(any_violation_sql(ALL_RULES)))
            audit(load, flagged, report_date)
        findings_df = findings(flagged, ALL_RULES)
        load.append(
            FRAUD_REPORT, build_new_report_rows(findings_df, report_df, report_date)
        )

    run_concurrently(load.spark, [append_findings, write_card_activity])
    return star


def _is_report_up_to_date(version: Version) -> bool:
    """Return whether the report covers all data in ``version``; other jobs may have loaded more."""
    last_checked = version.last_written_by(CARD_ACTIVITY)
    return last_checked > 0 and last_checked >= max(
        map(version.last_written_by, REPORT_INPUTS)
    )
