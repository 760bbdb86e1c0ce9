"""Build one SCD2 terminal history from office spreadsheets that each list only their own terminals.

An office's sheet stays in effect until it sends the next one, so a late, empty or unreadable file
causes no deletes. A terminal is deleted only when it is absent from every office's effective sheet.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardwarden.functions.times import date_literal
from cardwarden.operators.history import rebuild_from
from cardwarden.operators.joins import lookup_join
from cardwarden.plans.ingest import TERMINAL_FILES, ingest_dated_files
from cardwarden.schemas import BY_DELIVERY, INBOX_FILES, TERMINALS, Table
from cardwarden.session import run_concurrently
from cardwarden.sources import inbox
from cardwarden.sources.feeds import Feeds, collect_distinct_days
from cardwarden.storage.warehouse import Load, Warehouse

SHEETS = Table("DWH_OFFICE_SHEETS", ("office string", "feed_date date"))
SHEET_ROWS = Table(
    "DWH_OFFICE_TERMINALS",
    (*TERMINAL_FILES.staging.fields, "office string"),
    BY_DELIVERY,
)


def office_terminal_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one terminal history from the offices' sheets, tolerating late or missing ones."""
    files = inbox.filter_inbox_files(
        Feeds(spark, data_dir).read(INBOX_FILES), TERMINAL_FILES.prefix
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        apply_sheets(load, ingest_dated_files(load, TERMINAL_FILES, files))
    return load.read(TERMINALS.history).drop("feed_date")


def apply_sheets(load: Load, rows: DataFrame) -> None:
    """Store the rows of incoming files and rebuild the history from their earliest feed date.

    A file's rows replace any previously stored for the same file path.
    """
    incoming_days = collect_distinct_days(rows, "feed_date")
    if not incoming_days:
        return
    rows = rows.selectExpr("*", "substring_index(file_path, '/', 1) AS office")
    partitions = set(map(str, incoming_days))
    retained = load.read(SHEET_ROWS, partitions).join(rows, "file_path", "left_anti")
    writes = [
        partial(
            load.replace,
            SHEET_ROWS,
            retained.unionByName(rows.select(retained.columns)),
            partitions,
        ),
        partial(
            load.append, SHEETS, rows.select(SHEETS.columns).subtract(load.read(SHEETS))
        ),
    ]
    run_concurrently(load.spark, writes)

    rebuild_days = [
        day
        for day in collect_distinct_days(load.read(SHEETS), "feed_date")
        if day >= incoming_days[0]
    ]
    superseded_sql = (
        "lead(feed_date) OVER (PARTITION BY office ORDER BY feed_date) AS superseded"
    )
    effective_sheets = load.stage(
        load.read(SHEETS)
        .selectExpr("*", superseded_sql)
        .selectExpr(
            "*", f"explode(array({', '.join(map(date_literal, rebuild_days))})) AS day"
        )
        .filter("day >= feed_date AND (day < superseded) IS NOT FALSE")
    )
    sheet_rows = load.read(
        SHEET_ROWS, set(map(str, collect_distinct_days(effective_sheets, "feed_date")))
    )
    snapshots = (
        lookup_join(sheet_rows, effective_sheets, SHEETS.columns, "inner")
        .groupBy("terminal_id", "day")
        .agg(F.max(struct("feed_date", *TERMINALS.tracked)).alias("newest"))
        .selectExpr(
            "terminal_id",
            *[f"newest.{c}" for c in TERMINALS.tracked],
            "day AS feed_date",
        )
    )
    history = rebuild_from(
        load.read(TERMINALS.history), snapshots, TERMINALS, rebuild_days
    )
    load.replace(TERMINALS.history, history)
