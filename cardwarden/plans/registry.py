"""The table registry: which tables the warehouse publishes, and when they were last loaded."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.times import start_of_day
from cardwarden.operators.joins import union_all
from cardwarden.plans.report import REPORT_INPUTS
from cardwarden.schemas import FRAUD_REPORT, MASTER_DIMENSIONS, REGISTRY, Table
from cardwarden.storage.warehouse import Load, Version, Warehouse

REGISTERED_TABLES = (*REPORT_INPUTS, FRAUD_REPORT)

# Sentinel last_update value for a table that has never been loaded.
NEVER_LOADED = date(2001, 1, 1)


def create_tables(warehouse: Warehouse) -> None:
    """Create missing tables and initialize the registry. No-op if the registry already exists."""
    if warehouse.latest().has(REGISTRY):
        return
    table_names_sql = ", ".join(f"'{table.name}'" for table in REGISTERED_TABLES)
    entries = warehouse.spark.sql(
        f"SELECT explode(array({table_names_sql})) AS tbl_name, {start_of_day(NEVER_LOADED)} AS last_update"
    )
    with warehouse.load() as load:
        for table in (*REGISTERED_TABLES, *(dim.current for dim in MASTER_DIMENSIONS)):
            load.create(table)
        load.replace(REGISTRY, entries)


def refresh_registry(load: Load, day: date) -> None:
    """Mark all registered tables as loaded up to ``day``, whether or not they changed."""
    last_update_sql = f"greatest(last_update, {start_of_day(day)}) AS last_update"
    load.replace(REGISTRY, load.read(REGISTRY).selectExpr("tbl_name", last_update_sql))


def row_counts(
    version: Version, tables: Iterable[Table] = REGISTERED_TABLES
) -> DataFrame:
    """Return the row count of each table. Only the Parquet footers need to be read."""
    return union_all(
        version.read(table).selectExpr(
            f"'{table.name}' AS tbl_name", "count(*) AS row_count"
        )
        for table in tables
    )


def audit_tables(version: Version) -> DataFrame:
    """Return the registry joined with each table's row count."""
    return row_counts(version).join(version.read(REGISTRY), "tbl_name")
