"""Detect the effects of late-arriving data on the append-only fraud report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.operators.rules import ALL_RULES
from cardwarden.plans.daily import run_pending_days
from cardwarden.plans.star import StoredStar
from cardwarden.schemas import EVENT_KEY, FRAUD_REPORT
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported findings that are no longer valid or were reported after their event date.

    If ``data_dir`` contains raw feeds, the daily job first loads them into a scratch warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        warehouse = Warehouse(spark)
        run_pending_days(warehouse, Feeds(spark, data_dir))
    version = warehouse.latest()
    findings_df = StoredStar(version).screened().findings(ALL_RULES)
    return find_corrections(version.read(FRAUD_REPORT), findings_df)


def find_corrections(report_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return report rows that are ``withdrawn`` (not in ``findings_df``) or otherwise ``late``."""
    combined_df = report_df.selectExpr("*", "false AS holds").unionByName(
        findings_df.selectExpr(*EVENT_KEY, "true AS holds"), allowMissingColumns=True
    )
    events = combined_df.groupBy(*EVENT_KEY).agg(
        expr("min(report_dt) AS report_dt"), expr("max(holds) AS holds")
    )
    status_sql = """CASE WHEN NOT holds THEN 'withdrawn'
        WHEN report_dt > to_date(event_dt) THEN 'late' END"""
    classified_events = events.selectExpr(
        *EVENT_KEY, "report_dt", f"{status_sql} AS status"
    )
    return classified_events.filter("status IS NOT NULL")
