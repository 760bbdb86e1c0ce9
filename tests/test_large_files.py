"""Tests for text files split across tasks. All data, including malformed input, is synthetic."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import SparkSession

from cardwarden.plans.central import read_delivery_counts, load_transaction_folder
from cardwarden.plans.ingest import TRANSACTION_FILES
from cardwarden.plans.master_dumps import (
    REJECTED_INSERTS,
    ingest_scripts,
    inserts_staging_table,
)
from cardwarden.schemas import ACCOUNTS, CARDS, INBOX_FILES
from cardwarden.sources.inbox import filter_inbox_files
from cardwarden.sources.text_files import read_segments
from cardwarden.storage.warehouse import Warehouse
from tests.support import DAY_1, DAY_2, DAY_3, to_multiset, create_df
from tests.test_ingest import (
    TRANSACTION_HEADER,
    write_and_list_files,
    make_file_listing,
    text_line,
)


@pytest.fixture
def small_blocks(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


def test_split_read_matches_whole_file_read(small_blocks, tmp_path):
    edge_cases = [
        TRANSACTION_HEADER,
        "",
        "short",
        text_line('"a;b"'),
        text_line('a"b'),
        text_line("lone\rreturn"),
    ]
    lines = [
        TRANSACTION_HEADER,
        *[text for n in range(20) for text in (text_line(f"я{n}"), *edge_cases)],
    ]
    contents = {
        "o/inbox/transactions_28022024.txt": "\N{BYTE ORDER MARK}\n"
        + "\r\n".join(lines),
        "o/inbox/transactions_28022024_bad.txt": "\n".join(["no header", *lines[:3]]),
        "o/inbox/transactions_28022024_blank.txt": "\r\n\n",
    }
    files_df = write_and_list_files(small_blocks, tmp_path, contents)
    segments_df = read_segments(
        filter_inbox_files(files_df, TRANSACTION_FILES.prefix), "\n"
    )
    assert segments_df.select("block").distinct().count() > 2
    inline_files_df = create_df(small_blocks, INBOX_FILES, make_file_listing(contents))
    assert to_multiset(TRANSACTION_FILES.records(files_df)) == to_multiset(
        TRANSACTION_FILES.records(inline_files_df)
    )


def test_central_files_load_once_in_date_order(spark, tmp_path):
    def write_daily_file(day: date, *lines: str, trailing_bytes: bytes = b"") -> None:
        (tmp_path / f"transactions_{day:%d%m%Y}.txt").write_bytes(
            "\n".join([TRANSACTION_HEADER, *lines]).encode() + trailing_bytes
        )

    warehouse = Warehouse(spark)
    write_daily_file(
        DAY_3,
        text_line("resent"),
        text_line("new"),
        text_line("damaged"),
        trailing_bytes=b"\xff",
    )
    write_daily_file(DAY_2, text_line("resent"), text_line("resent"), "cut;off")
    assert load_transaction_folder(warehouse, str(tmp_path)) == [DAY_2, DAY_3]
    assert load_transaction_folder(warehouse, str(tmp_path)) == []
    counts_df = read_delivery_counts(warehouse.latest()).select(
        "trans_id", "feed_date", "deliveries"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("resent", DAY_2, 3), ("new", DAY_3, 1)]
    )
    assert to_multiset(
        warehouse.read(TRANSACTION_FILES.quarantine).select("file_path", "reason")
    ) == to_multiset(
        [
            ("transactions_29022024.txt", "wrong_field_count"),
            ("transactions_01032024.txt", "bad_encoding"),
        ]
    )


def test_sql_values_round_trip_across_block_boundaries(small_blocks, tmp_path):
    rng = Random(1)
    fragments = [
        "'",
        ";",
        "\n",
        "\r\n",
        "/*",
        "*/",
        "--",
        ",",
        "(",
        ")",
        " ",
        "null",
        "007",
        "ё",
        "\\",
    ]
    fragments.append(");\ninsert into cards (card_num) values ('x');")
    values = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(150)
    ] + ["x;" * 2500]
    comments = ["", "/* it's; 'no' row */", "-- don't; stop\n"]
    script = "".join(
        f"{rng.choice(comments)}INSERT INTO cards (account, card_num)\n"
        f"\tvalues ( '{escaped}'\t, {n});\n"
        for n, value in enumerate(values)
        for escaped in [value.replace("'", "''")]
    )
    (tmp_path / "master_28022024.sql").write_bytes(script.encode())
    warehouse = Warehouse(small_blocks)
    ingest_scripts(warehouse, str(tmp_path))
    expected = [(str(n), value, None, None, DAY_1) for n, value in enumerate(values)]
    assert to_multiset(warehouse.read(inserts_staging_table(CARDS))) == to_multiset(
        expected
    )


def test_invalid_inserts_are_quarantined_and_other_statements_skipped(spark, tmp_path):
    script_path = tmp_path / "undated.sql"
    script_path.write_text(
        """create table accounts (account varchar(128), client integer); drop table cards;
        insert into bank.accounts (account, valid_to, client)
        values ('1', '2024-03-01', 'VIP-1'), (NULL, null, ''), ('2', 'soon', 2), ('3');
        insert into loans (id) values (1);
        insert into accounts select * from elsewhere;
        insert into accounts (account) values ('cut; off"""
    )
    os.utime(script_path, (0, datetime(2024, 2, 29, 12, tzinfo=UTC).timestamp()))
    warehouse = Warehouse(spark)
    assert ingest_scripts(warehouse, str(tmp_path)).count() == 2
    assert to_multiset(warehouse.read(inserts_staging_table(ACCOUNTS))) == to_multiset(
        [("1", DAY_3, "VIP-1", None, None, DAY_2), (None, None, "", None, None, DAY_2)]
    )
    assert sorted(row.reason for row in warehouse.read(REJECTED_INSERTS).collect()) == [
        "bad_date",
        "unknown_table",
        *["unreadable_statement"] * 2,
        "wrong_value_count",
    ]
