"""Stage card, account and client master data from SQL scripts of INSERT statements."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, regexp_extract, to_date

from cardwarden.functions.parsing import parse_compact_date
from cardwarden.schemas import MASTER_DIMENSIONS, SNAPSHOT_RENAMES, Dimension, Table
from cardwarden.session import run_concurrently
from cardwarden.sources.sql_dumps import parse_inserts
from cardwarden.sources.text_files import list_files
from cardwarden.storage.warehouse import Warehouse

# Script names end in the business date (ddMMyyyy). If it is missing, the arrival date is used.
SCRIPT_NAME_PATTERN = r"([0-9]{8})\.sql\z"

REJECTED_INSERTS = Table(
    "QRN_MASTER_SCRIPTS",
    ("file_path string", "feed_date date", "statement string", "reason string"),
)


def inserts_staging_table(dimension: Dimension) -> Table:
    """Return the staging table for a dimension's script rows, using its snapshot feed's schema."""
    return dimension.feed.named(f"STG_{dimension.name.upper()}_SCRIPTS")


def ingest_scripts(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the three staging tables from a folder's SQL scripts and return all staged rows.

    Values are mapped by each statement's column list, and omitted columns are null. Duplicates
    and null keys are kept. An INSERT that cannot be parsed, has an invalid date or targets an
    unknown table is quarantined.
    """
    scripts = list_files(warehouse.spark, folder, "*.sql").drop("content")
    with_date_suffix = scripts.withColumn(
        "stamp", regexp_extract("file_path", SCRIPT_NAME_PATTERN, 1)
    )
    feed_date = coalesce(parse_compact_date("stamp"), to_date("arrived_at"))
    dated_scripts = with_date_suffix.withColumn("feed_date", feed_date)
    when_clauses = " ".join(
        f"WHEN '{dimension.name}' THEN {_rejection_reason_sql(dimension)}"
        for dimension in MASTER_DIMENSIONS
    )
    with warehouse.load() as load:
        rows = load.stage(parse_inserts(dated_scripts)).withColumnRenamed(
            "reason", "flaw"
        )
        reason_sql = f"CASE table {when_clauses} ELSE 'unknown_table' END"
        rows = rows.selectExpr("*", f"coalesce(flaw, {reason_sql}) AS reason")
        writes = [
            partial(
                load.replace,
                inserts_staging_table(dimension),
                _parse_dimension_rows(rows.filter("reason IS NULL"), dimension),
            )
            for dimension in MASTER_DIMENSIONS
        ]
        write_rejected = partial(
            load.replace, REJECTED_INSERTS, rows.filter("reason IS NOT NULL")
        )
        run_concurrently(load.spark, [*writes, write_rejected])

    staged = [
        load.read(inserts_staging_table(dimension))
        .withColumnsRenamed({**SNAPSHOT_RENAMES, "client": "client_id"})
        .selectExpr("*", f"'{dimension.name}' AS dimension")
        for dimension in MASTER_DIMENSIONS
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), staged)
    leading_columns = ["dimension", "feed_date"]
    audit_columns = ["create_dt", "update_dt"]
    return combined.select(
        *leading_columns,
        *combined.drop(*leading_columns, *audit_columns).columns,
        *audit_columns,
    )


def _column_value_sql(column: str) -> str:
    return f"get(values, int(array_position(columns, '{column}')) - 1)"


def _rejection_reason_sql(dimension: Dimension) -> str:
    date_exprs = [
        _column_value_sql(column)
        for column, data_type in dimension.feed.types.items()
        if data_type == "date"
    ]
    has_invalid_date = " OR ".join(
        f"{expr} IS NOT NULL AND try_cast({expr} AS date) IS NULL"
        for expr in date_exprs
    )
    return f"IF({has_invalid_date}, 'bad_date', NULL)"


def _parse_dimension_rows(rows: DataFrame, dimension: Dimension) -> DataFrame:
    source_fields = list(dimension.feed.types.items())[:-1]
    cast_exprs = [
        f"try_cast({_column_value_sql(column)} AS {data_type}) AS {column}"
        for column, data_type in source_fields
    ]
    return rows.filter(f"table = '{dimension.name}'").selectExpr(
        *cast_exprs, "feed_date"
    )
