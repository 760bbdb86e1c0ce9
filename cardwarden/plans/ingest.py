"""Jobs that ingest files from the offices' drop folders.

Every line of a correctly named file is written to a staging table or a quarantine table, and a
malformed file never blocks the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from cardwarden.operators import staging
from cardwarden.schemas import (
    BLACKLIST_FEED,
    BY_DELIVERY,
    FACT_BLACKLIST,
    INBOX_FILES,
    OPERATION_FIELDS,
    TERMINAL_SNAPSHOTS,
    TRANSACTION_FEED,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.sources import inbox
from cardwarden.sources.delimited import delimited_records
from cardwarden.sources.feeds import Feeds, collect_distinct_days
from cardwarden.sources.workbooks import workbook_records
from cardwarden.storage.warehouse import Load, Version, Warehouse

ORIGIN_FIELDS = ("file_path string", "feed_date date")

# Files are keyed by path and arrival time, so a file resent under the same name counts as new.
LOADED_FILES = Table(
    "DWH_LOADED_FILES", ("file_path string", "arrived_at timestamp_ntz")
)


@dataclass(frozen=True)
class FileFeed:
    """Configuration for decoding, validating and casting the files of one feed.

    ``headings`` are the source header names for the columns of ``feed``, in the same order.
    """

    prefix: str
    feed: Table
    headings: tuple[str, ...]
    decode: Callable[[DataFrame, tuple[str, ...]], DataFrame]
    fault: Callable[[], Column]
    typed: Callable[[DataFrame], DataFrame]
    typed_fields: tuple[str, ...]

    @property
    def staging(self) -> Table:
        return Table(
            f"STG_{self.prefix.upper()}_FILES", (*self.typed_fields, *ORIGIN_FIELDS)
        )

    @property
    def quarantine(self) -> Table:
        fields = (*ORIGIN_FIELDS, "line string", "reason string")
        return Table(f"QRN_{self.prefix.upper()}_FILES", fields, BY_DELIVERY)

    def records(self, files: DataFrame) -> DataFrame:
        """Decode this feed's raw files into string records, with any rejection ``reason``."""
        return self.checked(inbox.filter_inbox_files(files, self.prefix))

    def checked(self, files: DataFrame) -> DataFrame:
        """Like ``records``, for files already filtered to this feed that have a ``feed_date``."""
        decoded = self.decode(files, self.headings)
        raw = decoded.withColumnsRenamed(dict(zip(self.headings, self.feed.columns)))
        return raw.withColumn("reason", coalesce("reason", self.fault()))

    def accepted(self, records: DataFrame) -> DataFrame:
        return self.typed(records.filter("reason IS NULL"))


TRANSACTION_FILES = FileFeed(
    inbox.TRANSACTION_FILES,
    TRANSACTION_FEED,
    tuple(TRANSACTION_FEED.columns[:-1]),
    delimited_records,
    staging.transaction_fault,
    staging.valid_transactions,
    OPERATION_FIELDS,
)
TERMINAL_FILES = FileFeed(
    inbox.TERMINAL_FILES,
    TERMINAL_SNAPSHOTS,
    tuple(TERMINAL_SNAPSHOTS.columns[:-1]),
    workbook_records,
    lambda: expr("IF(terminal_id IS NULL, 'missing_key', NULL)"),
    lambda rows: rows,
    TERMINAL_SNAPSHOTS.fields[:-1],
)
BLACKLIST_FILES = FileFeed(
    inbox.BLACKLIST_FILES,
    BLACKLIST_FEED,
    ("passport", "date"),
    partial(workbook_records, dates=["date"]),
    staging.blacklist_fault,
    staging.valid_blacklist_entries,
    FACT_BLACKLIST.fields[:-1],
)
FILE_FEEDS = (TRANSACTION_FILES, TERMINAL_FILES, BLACKLIST_FILES)


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest semicolon-delimited transaction files as typed rows, mapping columns by header."""
    files = Feeds(spark, data_dir).read(INBOX_FILES)
    return ingest(Warehouse(spark, warehouse_dir), files, TRANSACTION_FILES)


def ingest_terminal_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest terminal snapshot spreadsheets as rows."""
    files = Feeds(spark, data_dir).read(INBOX_FILES)
    return ingest(Warehouse(spark, warehouse_dir), files, TERMINAL_FILES)


def ingest_blacklist_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest passport blacklist spreadsheets as typed rows."""
    files = Feeds(spark, data_dir).read(INBOX_FILES)
    return ingest(Warehouse(spark, warehouse_dir), files, BLACKLIST_FILES)


def ingest(warehouse: Warehouse, files: DataFrame, source: FileFeed) -> DataFrame:
    """Decode a feed's files once and overwrite its staging and quarantine tables.

    Returns the staged rows.
    """
    with warehouse.load() as load:
        records = load.stage(source.records(files))
        writes = [
            partial(load.replace, source.staging, source.accepted(records)),
            partial(
                load.replace, source.quarantine, records.filter("reason IS NOT NULL")
            ),
        ]
        run_concurrently(load.spark, writes)
    return load.read(source.staging)


def filter_unloaded_files(version: Version, files: DataFrame) -> DataFrame:
    return files.join(version.read(LOADED_FILES), LOADED_FILES.columns, "left_anti")


def ingest_dated_files(load: Load, source: FileFeed, files: DataFrame) -> DataFrame:
    """Decode a feed's dated files once and return typed rows, readable until the load ends.

    Rejected rows are quarantined, replacing any previously quarantined for the same file paths.
    """
    rejected_line = expr("IF(reason IS NULL, NULL, line)")
    records = source.checked(files).withColumn("line", rejected_line)
    records = load.stage(records, packed=source is TRANSACTION_FILES)
    partitions = set(map(str, collect_distinct_days(files, "feed_date")))
    retained = load.read(source.quarantine, partitions).join(
        files, "file_path", "left_anti"
    )
    rejected = records.filter("reason IS NOT NULL").select(retained.columns)
    load.replace(source.quarantine, retained.union(rejected), partitions)
    return source.accepted(records)
