"""Discover feed files in office drop folders and determine which dates are ready to load.

Each office delivers three files a day to ``OFFICE/inbox``. Files processed by an earlier loader are
in ``OFFICE/archive``. File listings have the columns of ``schemas.INBOX_FILES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.parsing import parse_compact_date
from cardwarden.sources.text_files import list_files

# The name prefix and the extension of each daily file.
TRANSACTION_FILES = "transactions"
TERMINAL_FILES = "terminals"
BLACKLIST_FILES = "passport_blacklist"
EXTENSIONS = {
    TRANSACTION_FILES: ".txt",
    TERMINAL_FILES: ".xlsx",
    BLACKLIST_FILES: ".xlsx",
}
ARCHIVED_EXTENSION = ".backup"

FEED_PATH_PATTERN = (
    rf"\A([^/]+)/(inbox|archive)/({'|'.join(EXTENSIONS)})_([0-9]{{8}})[^/]*\z"
)
CENTRAL_NAME_PATTERN = rf"\A{TRANSACTION_FILES}_([0-9]{{8}})"


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files in the office folders under ``root``.

    Only workbooks are read whole, and only by queries that use them. Text files are read line by
    line from their ``location``. Zero-byte files are treated as not yet delivered.
    """
    folder_glob = f"{root}/*/{{inbox,archive}}"
    workbook_ext = EXTENSIONS[TERMINAL_FILES]
    workbooks = list_files(spark, folder_glob, f"*{workbook_ext}", depth=3)
    other_files = list_files(spark, folder_glob, depth=3).filter(
        f"NOT endswith(file_path, '{workbook_ext}')"
    )
    listing = workbooks.unionByName(
        other_files.drop("content"), allowMissingColumns=True
    )
    return listing.withColumnRenamed("content", "file_bytes")


def read_central_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the transaction files directly under ``folder``, with their ``feed_date``."""
    files = list_files(spark, folder, f"*{EXTENSIONS[TRANSACTION_FILES]}").drop(
        "content"
    )
    parsed_df = files.selectExpr(
        "*", f"regexp_extract(file_path, r'{CENTRAL_NAME_PATTERN}') AS feed_date"
    )
    return parsed_df.withColumn("feed_date", parse_compact_date("feed_date")).filter(
        "feed_date IS NOT NULL"
    )


def parse_feed_paths(files: DataFrame) -> DataFrame:
    """Extract ``office``, ``folder``, ``feed`` and ``feed_date``, dropping invalid paths."""
    parts = ("office", "folder", "feed", "feed_date")
    parsed_df = files.selectExpr(
        "*",
        *[
            f"regexp_extract(file_path, r'{FEED_PATH_PATTERN}', {i}) AS {p}"
            for i, p in enumerate(parts, 1)
        ],
    ).withColumn("feed_date", parse_compact_date("feed_date"))
    feed_cases = " ".join(
        f"WHEN feed = '{feed}' THEN '{ext}'" for feed, ext in EXTENSIONS.items()
    )
    extension_sql = (
        f"CASE WHEN folder = 'archive' THEN '{ARCHIVED_EXTENSION}' {feed_cases} END"
    )
    return parsed_df.filter(
        f"feed_date IS NOT NULL AND endswith(file_path, {extension_sql})"
    )


def filter_inbox_files(files: DataFrame, feed: str) -> DataFrame:
    """Return the inbox files for the given feed."""
    return parse_feed_paths(files).filter(f"folder = 'inbox' AND feed = '{feed}'")


def pending_batches(files: DataFrame) -> DataFrame:
    """Return the feed count, status and load order for each office and date with inbox files.

    A date is ``done`` if all three feeds are archived, ``incomplete`` if any is missing,
    ``blocked`` if an earlier date is incomplete, and otherwise ``ready``.
    """
    batches = (
        parse_feed_paths(files)
        .groupBy("office", "feed_date")
        .agg(
            expr("size(collect_set(feed) FILTER (WHERE folder = 'inbox')) AS feeds"),
            expr(
                "size(collect_set(feed) FILTER (WHERE folder = 'archive')) AS archived"
            ),
        )
        .filter("feeds > 0")
    )
    running_window = "OVER (PARTITION BY office ORDER BY feed_date)"
    is_done = f"archived = {len(EXTENSIONS)}"
    is_incomplete = f"feeds < {len(EXTENSIONS)}"
    status_sql = f"""CASE WHEN {is_done} THEN 'done' WHEN {is_incomplete} THEN 'incomplete'
        WHEN max({is_incomplete} AND NOT {is_done}) {running_window} THEN 'blocked' ELSE 'ready' END"""
    load_order_sql = (
        f"IF(status = 'ready', int(count_if(status = 'ready') {running_window}), NULL)"
    )
    return batches.selectExpr(
        "office", "feed_date", "feeds", f"{status_sql} AS status"
    ).selectExpr("*", f"{load_order_sql} AS load_order")


def get_batch_files(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the inbox files that belong to the given rows of ``pending_batches``."""
    inbox_files = parse_feed_paths(files).filter("folder = 'inbox'")
    return inbox_files.join(batches, ["office", "feed_date"], "left_semi")


def plan_archive_moves(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Assign an unused ``archive_path`` to each inbox file in the given batches.

    Archive names are ``FEED_ddMMyyyy.backup``, then ``FEED_ddMMyyyy(1).backup`` and so on. Within
    each office, feed and date, files get the lowest-numbered unused names in path order.
    """
    delivery_keys = ["office", "feed", "feed_date"]
    partition_by = f"PARTITION BY {', '.join(delivery_keys)}"
    archived = (
        parse_feed_paths(files)
        .filter("folder = 'archive'")
        .select(*delivery_keys, "file_path")
    )
    to_archive = get_batch_files(files, batches).select(*delivery_keys, "file_path")
    # One candidate per inbox or archived file guarantees enough unused paths for each delivery.
    candidate_paths = (
        archived.unionByName(to_archive)
        .selectExpr(
            *delivery_keys,
            f"row_number() OVER ({partition_by} ORDER BY file_path) - 1 AS copy",
        )
        .selectExpr(
            "*",
            f"""concat(office, '/archive/', feed, '_', date_format(feed_date, 'ddMMyyyy'),
                IF(copy = 0, '', concat('(', copy, ')')), '{ARCHIVED_EXTENSION}')
                AS archive_path""",
        )
    )
    unused_paths = candidate_paths.join(
        archived.selectExpr("file_path AS archive_path"), "archive_path", "left_anti"
    )
    ranked_files = to_archive.selectExpr(
        "*", f"row_number() OVER ({partition_by} ORDER BY file_path) AS turn"
    )
    ranked_paths = unused_paths.selectExpr(
        "*", f"row_number() OVER ({partition_by} ORDER BY copy) AS turn"
    )
    return ranked_files.join(ranked_paths, [*delivery_keys, "turn"]).select(
        "file_path", "feed_date", "archive_path"
    )
