"""Ingest transaction files as they land in each office's folder and maintain control totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import sum_amount, operations
from cardwarden.plans.ingest import TRANSACTION_FILES
from cardwarden.schemas import BY_DELIVERY, INBOX_FILES, OPERATION_KEY, Table
from cardwarden.session import run_concurrently
from cardwarden.storage.warehouse import Load
from cardwarden.streaming.replay import replay
from cardwarden.streaming.runner import Stream

INGESTED_FILES = Table("DWH_INBOX_FILES", ("file_path string",))
ACCEPTED_LINES = Table("DWH_INBOX_LINES", TRANSACTION_FILES.staging.fields, BY_DELIVERY)
CONTROL_TOTALS = Table(
    "DWH_INBOX_TOTALS",
    (
        "office string",
        "feed_date date",
        "files bigint",
        "accepted_lines bigint",
        "operations bigint",
        "total_amt decimal(20,2)",
    ),
    BY_DELIVERY,
)


def take_files(load: Load, files: DataFrame) -> None:
    """Ingest files that have not been loaded yet and recompute control totals for their dates."""
    new_files = files.join(load.read(INGESTED_FILES), "file_path", "left_anti")
    deduplicated_files = new_files.groupBy("file_path").agg(
        expr("min_by(file_text, arrived_at) AS file_text")
    )
    records = load.stage(TRANSACTION_FILES.records(deduplicated_files))
    write_tasks = [
        partial(_store_accepted_lines, load, TRANSACTION_FILES.accepted(records)),
        partial(
            load.append,
            TRANSACTION_FILES.quarantine,
            records.filter("reason IS NOT NULL"),
        ),
        partial(load.append, INGESTED_FILES, deduplicated_files),
    ]
    run_concurrently(load.spark, write_tasks)


INBOX_STREAM = Stream((INBOX_FILES,), take_files)


def stream_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming transaction file once and return control totals per office and date."""
    return replay(spark, data_dir, INBOX_STREAM, arrival="arrived_at").read(
        CONTROL_TOTALS
    )


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Count files and lines, and count and sum deduplicated transactions, per office and date."""
    group_keys = ["office", "feed_date"]
    lines = lines.selectExpr("*", "substring_index(file_path, '/', 1) AS office")
    received_counts = lines.groupBy(*group_keys).agg(
        expr("count(DISTINCT file_path) AS files"), expr("count(*) AS accepted_lines")
    )
    grouped_txns = (
        lines.select(*group_keys, *OPERATION_KEY).distinct().groupBy(*group_keys)
    )
    txn_totals = grouped_txns.agg(operations(), sum_amount("amt").alias("total_amt"))
    return received_counts.join(txn_totals, group_keys)


def _store_accepted_lines(load: Load, lines: DataFrame) -> None:
    load.append(ACCEPTED_LINES, lines)
    dates = load.written_partitions(ACCEPTED_LINES)
    load.replace(
        CONTROL_TOTALS, compute_control_totals(load.read(ACCEPTED_LINES, dates)), dates
    )
