"""Tests for drop folder ingestion. All test data, including malformed input, is synthetic."""

from __future__ import annotations

import io
import json
import re
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import unescape

import pytest
from pyspark.sql import DataFrame

from cardwarden.plans import ingest, offices
from cardwarden.plans.daily import MissingFeedError
from cardwarden.plans.steps import OPERATIONS_STEP, load_day_by_day
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    INBOX_FILES,
    TERMINAL_SNAPSHOTS,
    TRANSACTION_FEED,
)
from cardwarden.sources import xlsx
from cardwarden.sources.feeds import FORMATS, UNREADABLE_LINES, Feeds
from cardwarden.sources.inbox import read_drop_folders
from cardwarden.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    run_definition,
    create_df,
    make_single_client_feeds,
    build_workbook,
    write_feeds,
    build_workbook_from_xml,
)

TRANSACTION_HEADER = ";".join(TRANSACTION_FEED.columns[:-1])
TERMINAL_HEADER = TERMINAL_SNAPSHOTS.columns[:-1]
ARRIVAL_TIME = datetime(2024, 2, 28, 23, 50)


def make_file_listing(contents: dict[str, str | bytes | None]) -> list[tuple]:
    return [
        (
            path,
            ARRIVAL_TIME,
            *((None, content) if isinstance(content, bytes) else (content, None)),
        )
        for path, content in contents.items()
    ]


def run_ingest(spark, source: ingest.FileFeed, contents: dict[str, str | bytes | None]):
    """Return the staged DataFrame and the file name suffix and reason of each quarantined row."""
    stem = f"o/inbox/{source.prefix}_28022024"
    warehouse = Warehouse(spark)
    files_df = create_df(
        spark,
        INBOX_FILES,
        make_file_listing({stem + suffix: contents[suffix] for suffix in contents}),
    )
    staged_df = ingest.ingest(warehouse, files_df, source)
    quarantined = warehouse.read(source.quarantine).collect()
    return staged_df, sorted(
        (row.file_path.removeprefix(stem), row.reason) for row in quarantined
    )


def text_line(
    trans_id: str, time: str = "2024-02-28 10:00:00", terminal: str = "north"
) -> str:
    return f"{trans_id};{time};1,5;card;PAYMENT;SUCCESS;{terminal}"


def make_office_files(office: str, day: date, time: str) -> dict[str, str | bytes]:
    inbox = f"{office}/inbox"
    date_suffix = f"{day:%d%m%Y}"
    transaction = text_line("1", f"{day} {time}", office)
    return {
        f"{inbox}/transactions_{date_suffix}.txt": f"{TRANSACTION_HEADER}\n{transaction}\ncut-off line",
        f"{inbox}/terminals_{date_suffix}.xlsx": build_workbook(
            [TERMINAL_HEADER, (office, "POS", office)]
        ),
        f"{inbox}/passport_blacklist_{date_suffix}.xlsx": build_workbook(
            [("date", "passport"), ("1.1.24", "p")]
        ),
    }


def write_and_list_files(
    spark, folder: Path, files: dict[str, str | bytes]
) -> DataFrame:
    """Write the files to drop folders on disk and return the full file listing."""
    for path, content in files.items():
        target = folder / "offices" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content if isinstance(content, bytes) else content.encode())
    return read_drop_folders(spark, str(folder / "offices"))


def test_parses_quotes_line_endings_and_reordered_header(spark):
    long_value = 'x""' * 20_000
    fields = [
        '"a;b"',
        '"say ""hi"""',
        '""',
        " padded ",
        "twice",
        "twice",
        f'"{long_value}"',
    ]
    reordered_header = ";".join(['"shift"', *reversed(TRANSACTION_HEADER.split(";"))])
    reordered_line = ";".join(reversed(text_line("reordered").split(";")))
    staged_df, quarantined = run_ingest(
        spark,
        ingest.TRANSACTION_FILES,
        {
            ".txt": "\N{BYTE ORDER MARK}"
            + "\r\n\r\n".join([TRANSACTION_HEADER, *map(text_line, fields), ""]),
            "_copy.txt": f"\n{reordered_header}\n7;{reordered_line}",
            ".TXT": f"{TRANSACTION_HEADER}\n{text_line('misnamed')}",
        },
    )
    expected_ids = [
        "a;b",
        'say "hi"',
        None,
        " padded ",
        "twice",
        "twice",
        'x"' * 20_000,
        "reordered",
    ]
    assert to_multiset(staged_df.select("trans_id", "terminal")) == to_multiset(
        (value, "north") for value in expected_ids
    )
    assert quarantined == []


def test_malformed_lines_and_files_are_quarantined(spark):
    lines = [
        text_line("ok"),
        text_line('a"b'),
        text_line('"a"b'),
        text_line("a;b"),
        "short",
        TRANSACTION_HEADER,
    ]
    staged_df, quarantined = run_ingest(
        spark,
        ingest.TRANSACTION_FILES,
        {
            ".txt": "\n".join([TRANSACTION_HEADER, *lines]),
            "_doubled.txt": f"{TRANSACTION_HEADER};amount\n{text_line('1')};2",
            "_lacking.txt": TRANSACTION_HEADER.replace("amount", "sum")
            + "\n"
            + text_line("1"),
            "_empty.txt": "\n",
            "_null.txt": None,
        },
    )
    assert to_multiset(staged_df.select("trans_id")) == to_multiset([("ok",)])
    assert quarantined == [
        (".txt", "bad_time"),
        *[(".txt", "stray_quote")] * 2,
        *[(".txt", "wrong_field_count")] * 2,
        ("_doubled.txt", "bad_header"),
        ("_empty.txt", "empty_file"),
        ("_lacking.txt", "bad_header"),
        ("_null.txt", "empty_file"),
    ]


def test_terminal_workbooks_round_trip(spark):
    rows = [
        ("007", "POS", " Ёлкин ", 'a;"b"\n<c> & d'),
        ("t2", None, None, "x" * 2000),
    ] * 2
    workbook = build_workbook([TERMINAL_HEADER, *rows, (), ("", "ATM")])
    reordered_rows = [("note", *reversed(row)) for row in [TERMINAL_HEADER, *rows]]
    staged_df, quarantined = run_ingest(
        spark,
        ingest.TERMINAL_FILES,
        {
            ".xlsx": workbook,
            "_inline.xlsx": build_workbook(reordered_rows, shared=False),
            "_cut.xlsx": workbook[:-40],
            "_doubled.xlsx": build_workbook([[*TERMINAL_HEADER, "terminal_id"], *rows]),
            "_null.xlsx": None,
        },
    )
    assert to_multiset(staged_df.drop("file_path")) == to_multiset(
        (*row, DAY_1) for row in rows * 2
    )
    assert quarantined == [
        (".xlsx", "missing_key"),
        ("_cut.xlsx", "unreadable_file"),
        ("_doubled.xlsx", "bad_header"),
        ("_null.xlsx", "unreadable_file"),
    ]


def test_blacklist_workbooks_are_parsed_and_validated(spark):
    rows = [
        ("date", "passport"),
        ("1.2.99", " 01 "),
        ("30.02.24", "02"),
        ("1.2.24", None),
    ]
    staged_df, quarantined = run_ingest(
        spark, ingest.BLACKLIST_FILES, {".xlsx": build_workbook(rows)}
    )
    assert to_multiset(staged_df.drop("file_path")) == to_multiset(
        [(" 01 ", date(1999, 2, 1), DAY_1)]
    )
    assert quarantined == [(".xlsx", "bad_date"), (".xlsx", "missing_passport")]


def test_reads_cells_without_references_and_with_rich_text_runs():
    header = '<row><c t="s"><v>0</v></c><c t="str"><v>b</v></c></row>'
    shared_strings = "<si><t>a</t></si><si><r><t>one </t></r><r><t>two</t></r><rPh><t>hint</t></rPh></si>"
    content = build_workbook_from_xml(
        header + '<row><c t="s"><v>1</v></c><c><v>12</v></c></row>', shared_strings
    )
    assert xlsx.read_columns(content, ["b", "a"]) == [["12", "one two"]]
    with pytest.raises(xlsx.InvalidWorkbookError):
        xlsx.read_columns(
            build_workbook_from_xml(
                header + "<row><c><v>1</v></c></row><row>", shared_strings
            ),
            ["a"],
        )


def test_serial_dates_are_formatted_only_in_date_columns():
    header = '<row><c t="str"><v>date</v></c><c t="str"><v>passport</v></c></row>'
    cells = [
        "<c><v>45351.5</v></c>",
        '<c t="str"><v>45351</v></c>',
        "<c><v>1e99</v></c>",
    ]
    content = build_workbook_from_xml(
        header + "".join(f"<row>{cell * 2}</row>" for cell in cells)
    )
    assert xlsx.read_columns(content, ["date", "passport"], dates=["date"]) == [
        ["29.02.24", "45351.5"],
        ["45351", "45351"],
        ["1e99", "1e99"],
    ]


def test_sample_workbooks_match_reference_xml_parsing(spark, medium_dir):
    expected = []
    for path, _, _, content, *_ in run_definition("named_files", medium_dir):
        if not re.search(r"/inbox/terminals_.*\.xlsx$", path):
            continue
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        xml = "".join(archive.read(name).decode() for name in archive.namelist())
        shared_strings = re.findall(r"<si><t[^>]*>([^<]*)", xml)
        header, *rows = [
            {
                column: unescape(shared_strings[int(index)] if index else inline)
                or None
                for column, index, inline in re.findall(
                    r'<c r="([A-Z]+)[^>]*>(?:<v>(\d+)|<is><t[^>]*>([^<]*))', row
                )
            }
            for row in xml.split("<row")[1:]
        ]
        if set(TERMINAL_HEADER) <= set(header.values()):
            records = [
                {header[column]: value for column, value in row.items()} for row in rows
            ]
            expected += [(*map(row.get, TERMINAL_HEADER), path) for row in records]
    staged_df = ingest.ingest_terminal_workbooks(spark, medium_dir).drop("feed_date")
    assert expected
    assert to_multiset(staged_df) == to_multiset(row for row in expected if row[0])


def test_incomplete_office_stays_pending_without_blocking_others(spark, tmp_path):
    def deliver_and_run(files: dict[str, str | bytes]) -> list[date]:
        return offices.run_drop_folders(
            warehouse, master_feeds, write_and_list_files(spark, tmp_path, files)
        )

    master_feeds = Feeds(spark, write_feeds(tmp_path, **make_single_client_feeds()))
    warehouse = Warehouse(spark)
    day_2_files = make_office_files("north", DAY_2, "10:00:00") | make_office_files(
        "юг", DAY_2, "10:30:00"
    )
    late_files = dict([day_2_files.popitem()])
    assert deliver_and_run(
        make_office_files("north", DAY_1, "10:00:00") | day_2_files
    ) == [DAY_1, DAY_2]
    pending_df = offices.list_pending_files(
        warehouse, write_and_list_files(spark, tmp_path, {})
    )
    assert to_multiset(pending_df) == to_multiset(
        (path, "incomplete") for path in day_2_files if path.startswith("юг")
    )
    assert deliver_and_run(late_files) == [DAY_2]
    assert deliver_and_run({}) == []
    report_df = warehouse.read(FRAUD_REPORT).select("event_dt", "event_type")
    assert to_multiset(report_df) == to_multiset([(datetime(2024, 2, 29, 10, 30), "3")])
    assert warehouse.read(ingest.TRANSACTION_FILES.quarantine).count() == 3


def test_run_for_date_requires_all_three_files_but_allows_empty_blacklist(
    spark, tmp_path
):
    def deliver_and_run(files: dict[str, str | bytes]) -> date:
        files_df = write_and_list_files(spark, tmp_path, files)
        return offices.run_drop_folders_for_date(
            warehouse, master_feeds, files_df, "28.02.2024"
        )

    master_feeds = Feeds(spark, write_feeds(tmp_path, **make_single_client_feeds()))
    warehouse = Warehouse(spark)
    files = make_office_files("north", DAY_2, "10:00:00") | make_office_files(
        "north", DAY_1, "10:00:00"
    )
    blacklist_path, _ = files.popitem()
    with pytest.raises(MissingFeedError, match="no file of passport_blacklist"):
        deliver_and_run(files)
    assert not warehouse.exists()
    assert (
        deliver_and_run({blacklist_path: build_workbook([("date", "passport")])})
        == DAY_1
    )
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("feed_date")
    ) == to_multiset([(DAY_1,)])


def test_preview_excludes_incomplete_offices(spark, tmp_path):
    files = make_office_files("north", DAY_1, "10:00:00") | make_office_files(
        "south", DAY_1, "10:30:00"
    )
    files |= dict(list(make_office_files("west", DAY_1, "10:45:00").items())[:2])
    folder = write_feeds(
        tmp_path, inbox_files=make_file_listing(files), **make_single_client_feeds()
    )
    report_df = offices.inbox_fraud_report(spark, folder).select(
        "event_dt", "event_type", "report_dt"
    )
    assert to_multiset(report_df) == to_multiset(
        [(datetime(2024, 2, 28, 10, 30), "3", DAY_1)]
    )


def test_inbox_files_and_feeds_produce_same_report(spark, tmp_path):
    feeds = generate_edge_case_feeds(seed=1)
    files = {}
    for name in ("transaction_feed", "terminal_snapshots", "blacklist_feed"):
        # The file formats do not distinguish empty strings from nulls.
        rows = [tuple(value or None for value in row) for row in feeds[name]]
        feeds[name] = [row for row in rows if row[-1] in (DAY_1, DAY_2)]

    def get_feed_rows(name: str, day: date) -> list[tuple]:
        return [row[:-1] for row in feeds[name] if row[-1] == day]

    for day in (DAY_1, DAY_2):
        lines = [
            ";".join(value or "" for value in row)
            for row in get_feed_rows("transaction_feed", day)
        ]
        files[f"o/inbox/transactions_{day:%d%m%Y}.txt"] = "\n".join(
            [TRANSACTION_HEADER, *lines]
        )
        files[f"o/inbox/terminals_{day:%d%m%Y}.xlsx"] = build_workbook(
            [TERMINAL_HEADER, *get_feed_rows("terminal_snapshots", day)]
        )
        files[f"o/inbox/passport_blacklist_{day:%d%m%Y}.xlsx"] = build_workbook(
            [("passport", "date"), *get_feed_rows("blacklist_feed", day)]
        )
    folder = write_feeds(tmp_path, **feeds | {"inbox_files": make_file_listing(files)})
    expected = run_definition("build_fraud_report", folder)
    assert expected
    assert to_multiset(offices.inbox_fraud_report(spark, folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_reads_partitioned_feeds_in_every_format(spark, tmp_path, file_format):
    rows = [("007", "POS", None, 'a;"b"\nc', DAY_1), ("t2", "ATM", "Ёлкин", "d", DAY_2)]
    path = str(tmp_path / f"terminal_snapshots.{file_format}")
    writer = create_df(spark, TERMINAL_SNAPSHOTS, rows).write.partitionBy("feed_date")
    writer.save(path, file_format, sep=";", escape='"', header=True)
    feeds = Feeds(spark, str(tmp_path), file_format)
    assert to_multiset(feeds.read(TERMINAL_SNAPSHOTS)) == to_multiset(rows)
    assert feeds.dates(TERMINAL_SNAPSHOTS) == [DAY_1, DAY_2]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_truncated_line_in_text_feed_is_quarantined(spark, tmp_path, file_format):
    def serialize_row(trans_id: str, day: date) -> str:
        values = [*text_line(trans_id).split(";"), str(day)]
        json_line = json.dumps(dict(zip(TRANSACTION_FEED.columns, values)))
        return ";".join(values) if file_format == "csv" else json_line

    truncated_line = serialize_row("cut", DAY_1)[:-20]
    header = [f"{TRANSACTION_HEADER};feed_date"] if file_format == "csv" else []
    lines = [
        *header,
        serialize_row("1", DAY_1),
        truncated_line,
        serialize_row("2", DAY_2),
    ]
    (tmp_path / f"transaction_feed.{file_format}").write_text("\n".join(lines))
    warehouse = Warehouse(spark)
    load_day_by_day(
        warehouse, Feeds(spark, str(tmp_path), file_format), [OPERATIONS_STEP]
    )
    assert to_multiset(
        warehouse.read(FACT_TRANSACTIONS).select("trans_id")
    ) == to_multiset(["1", "2"])
    assert to_multiset(warehouse.read(UNREADABLE_LINES).select("line")) == to_multiset(
        [(truncated_line,)]
    )
