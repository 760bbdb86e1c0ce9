"""Load the card warehouse, build the fraud report, and look at the results."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cardwarden.catalog import JOBS, STREAMS
from cardwarden.functions.times import parse_business_date
from cardwarden.plans import daily
from cardwarden.plans.central import load_transaction_folder
from cardwarden.plans.master_dumps import ingest_scripts
from cardwarden.plans.offices import (
    run_drop_folders,
    run_drop_folders_for_date,
    list_pending_files,
)
from cardwarden.plans.redelivery import load_redelivery, mend_quarantine
from cardwarden.plans.registry import row_counts
from cardwarden.schemas import TRANSACTION_FEED
from cardwarden.session import build_session
from cardwarden.sources.feeds import FORMATS, Feeds
from cardwarden.sources.inbox import read_drop_folders
from cardwarden.storage.warehouse import Warehouse

PREVIEW_ROWS = 20


class UsageError(Exception):
    """The command cannot be carried out as it was given."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    try:
        options.command(options)
    except (daily.MissingFeedError, UsageError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardwarden", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(handler) -> argparse.ArgumentParser:
        added = commands.add_parser(handler.__name__.strip("_"), help=handler.__doc__)
        added.set_defaults(command=handler)
        return added

    run = command(_run)
    for loader in (run, command(_backfill), command(_redeliver)):
        loader.add_argument("feeds", help="folder with the feed tables")
        loader.add_argument(
            "warehouse", help="folder of the warehouse; made if it is missing"
        )
        loader.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the feeds"
        )
    run.add_argument(
        "--date", type=_typed_date, help="ddMMyyyy, dd.MM.yyyy or dd/MM/yyyy"
    )
    run.add_argument(
        "--offices", help="folder of the offices' drop folders to take files from"
    )

    for reader in (command(_transactions), command(_scripts)):
        reader.add_argument("folder", help="folder with one file per business date")
        reader.add_argument(
            "warehouse", help="folder of the warehouse; made if it is missing"
        )
    command(_mend).add_argument("warehouse")

    show = command(_show)
    show.add_argument("warehouse")
    show.add_argument("tables", nargs="*", help="tables to preview")
    show.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    command(_jobs)
    job = command(_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("folder", help="folder with the feed tables, or a warehouse")
    job.add_argument(
        "--output", help="new folder for the whole result; else it is previewed"
    )

    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing", help="folder with one subfolder per streamed feed")
    stream.add_argument("warehouse", help="folder of the stream's own warehouse")
    stream.add_argument(
        "--feeds", help="folder with the feed tables that the stream looks up"
    )
    ending = stream.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    ending.add_argument(
        "--seal", action="store_true", help="the newest snapshots are complete"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _typed_date(text: str) -> str:
    try:
        parse_business_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse_and_feeds(options: argparse.Namespace) -> tuple[Warehouse, Feeds]:
    spark = _get_or_create_session()
    return Warehouse(spark, options.warehouse), Feeds(
        spark, options.feeds, options.format
    )


def _run(options: argparse.Namespace) -> None:
    """run the pending days, or one date"""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    files = read_drop_folders(feeds.spark, options.offices) if options.offices else None
    if options.offices and options.date:
        days = [run_drop_folders_for_date(warehouse, feeds, files, options.date)]
    elif options.offices:
        days = run_drop_folders(warehouse, feeds, files)
    elif options.date:
        days = [daily.run_business_date(warehouse, feeds, options.date)]
    else:
        days = daily.run_pending_days(warehouse, feeds)
    print(f"ran {', '.join(map(str, days))}" if days else "no day is ready to run")
    if options.offices:
        for path, status in (
            list_pending_files(warehouse, files).orderBy("file_path").toLocalIterator()
        ):
            print(f"waiting ({status}): {path}")


def _backfill(options: argparse.Namespace) -> None:
    """load all deliveries at once and build the report"""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    daily.backfill(warehouse, feeds)
    _print_row_counts(warehouse)


def _redeliver(options: argparse.Namespace) -> None:
    """load further transactions for dates that have run"""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    load_redelivery(warehouse, feeds.read(TRANSACTION_FEED))
    _print_row_counts(warehouse)


def _transactions(options: argparse.Namespace) -> None:
    """load the fact from central transaction files"""
    days = load_transaction_folder(
        Warehouse(_get_or_create_session(), options.warehouse), options.folder
    )
    print(f"loaded {', '.join(map(str, days))}" if days else "no file is new")


def _scripts(options: argparse.Namespace) -> None:
    """stage cards, accounts and clients from SQL scripts"""
    rows = ingest_scripts(
        Warehouse(_get_or_create_session(), options.warehouse), options.folder
    )
    rows.groupBy("dimension").count().show()


def _mend(options: argparse.Namespace) -> None:
    """mend and load the quarantined transaction lines"""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    if not warehouse.exists():
        raise UsageError(f"no warehouse in {options.warehouse}")
    mend_quarantine(warehouse).groupBy("outcome").count().show()


def _show(options: argparse.Namespace) -> None:
    """count the rows of all tables, or preview some"""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    version = warehouse.latest()
    if unknown := set(options.tables) - set(version.tables):
        raise UsageError(
            f"no table named {', '.join(sorted(unknown))} in {options.warehouse}"
        )
    for name in options.tables:
        rows = version.read(version.table_named(name))
        print(f"{name}: {rows.count()} rows")
        rows.show(options.rows, truncate=False)
    if not options.tables:
        _print_row_counts(warehouse)


def _jobs(_: argparse.Namespace) -> None:
    """list the jobs"""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """run one job by name"""
    result = JOBS[options.name](_get_or_create_session(), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """start or resume a stream"""
    stream = STREAMS[options.name]
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    if options.feeds:
        stream.load_lookups(warehouse, Feeds(warehouse.spark, options.feeds))
    elif stream.lookups and not warehouse.exists():
        raise UsageError(f"the first start of the {options.name} stream needs --feeds")
    query = stream.start(
        warehouse, options.landing, options.every, options.files_per_batch
    )
    query.awaitTermination()
    if options.seal:
        stream.seal(warehouse)


def _print_row_counts(warehouse: Warehouse) -> None:
    version = warehouse.latest()
    if not version.tables:
        raise UsageError(f"no warehouse in {warehouse.folder.root}")
    sizes = row_counts(version, map(version.table_named, version.tables))
    sizes.orderBy("tbl_name").show(len(version.tables), truncate=False)
