"""Load the transaction fact table from a folder with one central text file per day, of any size."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.plans.ingest import (
    LOADED_FILES,
    TRANSACTION_FILES,
    ingest_dated_files,
    filter_unloaded_files,
)
from cardwarden.plans.steps import read_duplicate_candidates
from cardwarden.schemas import FACT_TRANSACTIONS, OPERATION_KEY, Table
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import filter_by_feed_dates, collect_distinct_days
from cardwarden.sources.inbox import read_central_folder
from cardwarden.storage.warehouse import Load, Version, Warehouse

# Number of lines in each delivery that duplicate a previously seen transaction.
REPEATED_LINES = Table(
    "DWH_REPEATED_LINES", (*FACT_TRANSACTIONS.fields, "lines bigint")
)


def load_transaction_folder(warehouse: Warehouse, folder: str) -> list[date]:
    """Load new ``transactions_ddMMyyyy.txt`` files in date order and return their dates.

    Each date is committed separately. Invalid and truncated lines are quarantined with their
    source file path.
    """
    new_files = filter_unloaded_files(
        warehouse.latest(), read_central_folder(warehouse.spark, folder)
    )
    days = collect_distinct_days(new_files, "feed_date")
    for day in days:
        with warehouse.load() as load:
            day_files = filter_by_feed_dates(new_files, [day])
            _append_with_duplicate_counts(
                load, ingest_dated_files(load, TRANSACTION_FILES, day_files)
            )
            load.append(LOADED_FILES, day_files)
            load.mark_loaded(FACT_TRANSACTIONS, [day])
    return days


def read_delivery_counts(version: Version) -> DataFrame:
    """Return each stored transaction with its first ``feed_date`` and ``deliveries`` count."""
    first_deliveries = version.read(FACT_TRANSACTIONS).selectExpr("*", "1L AS lines")
    by_transaction = first_deliveries.unionByName(version.read(REPEATED_LINES)).groupBy(
        *OPERATION_KEY
    )
    return by_transaction.agg(
        expr("min(feed_date) AS feed_date"), expr("sum(lines) AS deliveries")
    )


def _append_with_duplicate_counts(load: Load, valid_rows: DataFrame) -> None:
    incoming = valid_rows.selectExpr(*FACT_TRANSACTIONS.columns, "1 AS is_new")
    existing = read_duplicate_candidates(load, valid_rows).selectExpr(
        *OPERATION_KEY, "0 AS is_new"
    )
    by_transaction = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
        *OPERATION_KEY
    )
    duplicate_counts = by_transaction.agg(
        expr("min(feed_date) AS feed_date"),
        expr("min(is_new) = 1 AS is_first"),
        expr("sum(is_new) - min(is_new) AS lines"),
    )
    duplicate_counts = load.stage(
        duplicate_counts.filter("feed_date IS NOT NULL"), packed=True
    )
    writes = [
        partial(
            load.append_bulk,
            FACT_TRANSACTIONS,
            duplicate_counts.filter("is_first"),
            duplicate_counts,
        ),
        partial(load.append, REPEATED_LINES, duplicate_counts.filter("lines > 0")),
    ]
    run_concurrently(load.spark, writes)
