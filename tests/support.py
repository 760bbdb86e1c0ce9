"""Helpers for building small test feeds and comparing results."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardwarden.definitions import build_definition_sql
from cardwarden.schemas import (
    DAILY_FEEDS,
    FRAUD_REVIEWS,
    INBOX_FILES,
    LEGACY_CARD_HISTORY,
    Table,
)

INPUT_TABLES = (*DAILY_FEEDS, LEGACY_CARD_HISTORY, INBOX_FILES, FRAUD_REVIEWS)
ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
FAR_FUTURE_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)
DAY_1 = date(2024, 2, 28)
DAY_2 = date(2024, 2, 29)
DAY_3 = date(2024, 3, 1)


def create_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    table = (
        schema
        if isinstance(schema, Table)
        else Table("rows", tuple(schema.split(", ")))
    )
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_feeds(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(folder: str, delivered: str = "true") -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per input table.

    ``delivered`` is a SQL predicate applied to the daily feeds.
    """
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        condition = delivered if table in DAILY_FEEDS else "true"
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet' WHERE {condition}"
        )
    return connection


def run_definition(name: str, folder: str, delivered: str = "true") -> list[tuple]:
    """Run the named SQL definition against the tables in ``folder`` and return its rows."""
    return (
        connect_duckdb(folder, delivered).execute(build_definition_sql(name)).fetchall()
    )


def make_transaction(
    trans_id: str,
    event_time: str,
    amount: str = "10",
    result: str = "SUCCESS",
    terminal: str = "north",
    card: str = "card",
    delivered: date = DAY_1,
) -> tuple:
    """Build a transaction feed row."""
    return trans_id, event_time, amount, card, "PAYMENT", result, terminal, delivered


def make_single_client_feeds(
    feed_dates: Sequence[date] = (DAY_1,), **expiry_dates: date
) -> dict[str, list[tuple]]:
    """Build feeds for one synthetic client with one card.

    Includes terminals in two cities and a blacklist entry for an unrelated passport.
    """
    client = (
        "1",
        "Last",
        "First",
        "Middle",
        None,
        "0000 000001",
        expiry_dates.get("passport"),
        "phone",
    )
    return {
        "card_snapshots": [("card", "account", None, None, day) for day in feed_dates],
        "account_snapshots": [
            ("account", expiry_dates.get("contract"), "1", None, None, day)
            for day in feed_dates
        ],
        "client_snapshots": [(*client, None, None, day) for day in feed_dates],
        "terminal_snapshots": [
            (terminal, "POS", city, None, day)
            for day in feed_dates
            for terminal, city in (
                ("north", "Northtown"),
                ("south", "Southtown"),
                ("web", None),
            )
        ],
        "blacklist_feed": [("0000 999999", "01.02.24", day) for day in feed_dates],
    }


def build_workbook(rows: Sequence[Sequence[str | None]], shared: bool = True) -> bytes:
    """Build an XLSX file of text cells, omitting cells whose value is None.

    The workbook's first sheet is stored second in the archive, as ``sheet2.xml``.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value: str) -> str:
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_rows = "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{column}{row_number}", v)
            for column, v in zip("ABCDEFGH", row)
            if v is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )
    return build_workbook_from_xml(sheet_rows, "".join(shared_strings))


def build_workbook_from_xml(sheet_rows: str, shared_strings: str = "") -> bytes:
    parts = {
        "xl/workbook.xml": """<workbook xmlns="urn:main" xmlns:r="urn:links"><sheets>
            <sheet name="export" r:id="b"/><sheet name="notes" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships xmlns="urn:package">
            <Relationship Id="a" Type="urn:x/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="urn:x/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="urn:x/sharedStrings" Target="texts.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="urn:main"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet xmlns="urn:main"><sheetData>{sheet_rows}</sheetData></worksheet>'
        ),
        "xl/texts.xml": f'<sst xmlns="urn:main">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
