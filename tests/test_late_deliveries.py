"""Tests for files and rows that arrive after their date was processed. All data is synthetic."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from cardwarden.plans import daily, ingest, offices
from cardwarden.plans.office_terminals import office_terminal_history
from cardwarden.plans.redelivery import (
    QUARANTINE,
    load_redelivery,
    reprocess_quarantine,
)
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    FRAUD_REPORT,
    TERMINALS,
    TRANSACTION_FEED,
)
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    run_definition,
    create_df,
    make_transaction,
    make_single_client_feeds,
    build_workbook,
    write_feeds,
)
from tests.test_ingest import (
    TRANSACTION_HEADER,
    TERMINAL_HEADER,
    write_and_list_files,
    make_office_files,
    text_line,
)

DAYS = (DAY_1, DAY_2, DAY_3)


def test_late_office_and_corrected_file_update_fact_table_and_report(spark, tmp_path):
    def deliver_and_run(files: dict[str, str | bytes]) -> list[date]:
        return offices.run_drop_folders(
            warehouse, master_feeds, write_and_list_files(spark, tmp_path, files)
        )

    master_feeds = Feeds(spark, write_feeds(tmp_path, **make_single_client_feeds()))
    warehouse = Warehouse(spark)
    late_office = "south [2] 100%+"
    assert deliver_and_run(
        make_office_files("north", DAY_1, "10:00:00")
        | make_office_files("north", DAY_2, "10:00:00")
    )
    assert deliver_and_run(make_office_files(late_office, DAY_1, "10:30:00")) == [DAY_1]
    report_df = warehouse.read(FRAUD_REPORT).select(
        "event_dt", "event_type", "report_dt"
    )
    assert to_multiset(report_df) == to_multiset(
        [(datetime(2024, 2, 28, 10, 30), "3", DAY_2)]
    )
    terminals_df = warehouse.read(TERMINALS.history).select(
        "terminal_id", "deleted_flg"
    )
    assert to_multiset(terminals_df) == to_multiset([("north", 0), (late_office, 0)])

    path = "north/inbox/transactions_28022024.txt"
    os.utime(tmp_path / "offices" / late_office / "inbox/transactions_28022024.txt")
    assert deliver_and_run(
        {path: "\n".join([TRANSACTION_HEADER, text_line("1"), text_line("mended")])}
    ) == [DAY_1]
    assert to_multiset(warehouse.read(FACT_TRANSACTIONS).select("trans_id")) == {
        ("1",): 3,
        ("mended",): 1,
    }
    quarantined = warehouse.read(ingest.TRANSACTION_FILES.quarantine).collect()
    assert len(quarantined) == 2 and path not in {row.file_path for row in quarantined}
    published_version = warehouse.latest().number
    assert deliver_and_run({}) == [] and warehouse.latest().number == published_version


@pytest.fixture(scope="module")
def batches() -> list[dict]:
    """Generate three daily batches for three offices, each arriving on one of three later days."""
    rng = Random(3)
    terminal_ids = [f"t{n}" for n in range(6)]
    return [
        {
            "office": office,
            "day": day,
            "arrived": DAY_3 + timedelta(days=rng.randint(1, 3)),
            "lines": [
                make_transaction(
                    f"{office}{n}",
                    f"{day} {rng.randrange(9, 15):02d}:{rng.randrange(60):02d}:00",
                    terminal=rng.choice(terminal_ids),
                    delivered=day,
                )
                for n in range(6)
            ],
            "sheet": [
                (terminal_id, "POS", rng.choice("XY"), None)
                for terminal_id in rng.sample(terminal_ids, rng.randrange(4))
            ],
            "entries": [("0000 000001", "1.3.24", day)]
            * (office == "c" and day == DAY_2),
        }
        for office in "abc"
        for day in DAYS
    ]


@pytest.fixture(scope="module")
def inbox_dir(batches, tmp_path_factory) -> str:
    files = []
    for batch in batches:
        arrival_time = datetime.combine(batch["arrived"], datetime.min.time())
        format_path = f"{batch['office']}/inbox/{{}}_{batch['day']:%d%m%Y}.{{}}".format
        text = "\n".join(
            [TRANSACTION_HEADER, *(";".join(row[:-1]) for row in batch["lines"])]
        )
        blacklist_workbook = build_workbook(
            [("passport", "date"), *(row[:-1] for row in batch["entries"])]
        )
        files += [
            (
                format_path("transactions", "txt"),
                arrival_time - timedelta(days=1),
                text,
                None,
            ),
            (
                format_path("terminals", "xlsx"),
                arrival_time,
                None,
                build_workbook([TERMINAL_HEADER, *batch["sheet"]]),
            ),
            (
                format_path("passport_blacklist", "xlsx"),
                arrival_time,
                None,
                blacklist_workbook,
            ),
        ]
    return write_feeds(
        tmp_path_factory.mktemp("inbox"),
        inbox_files=files,
        **make_single_client_feeds(),
    )


def write_batches_as_feeds(folder, batches: list[dict]) -> str:
    """Write batches as plain feeds, building terminal snapshots from each office's latest non-empty sheet."""
    terminal_batches = [batch for batch in batches if batch["sheet"]]
    snapshots = []
    for day in {batch["day"] for batch in terminal_batches}:
        latest_by_office = {
            batch["office"]: batch for batch in terminal_batches if batch["day"] <= day
        }
        candidates = sorted(
            (batch["day"], row)
            for batch in latest_by_office.values()
            for row in batch["sheet"]
        )
        snapshots += [
            (*row, day) for row in {row[0]: row for _, row in candidates}.values()
        ]
    feeds = make_single_client_feeds() | {
        "terminal_snapshots": snapshots,
        "transaction_feed": [row for batch in batches for row in batch["lines"]],
        "blacklist_feed": [row for batch in batches for row in batch["entries"]],
    }
    return write_feeds(folder, **feeds)


def test_terminal_history_matches_scd2_of_latest_office_sheets(
    spark, batches, inbox_dir, tmp_path
):
    expected = run_definition(
        "scd2_terminals", write_batches_as_feeds(tmp_path, batches)
    )
    assert any(row[4] for row in expected)
    assert to_multiset(office_terminal_history(spark, inbox_dir)) == to_multiset(
        expected
    )


def test_incremental_flags_match_nightly_full_recompute(
    spark, batches, inbox_dir, tmp_path
):
    def is_blocked(batch: dict, run_date: date) -> bool:
        earlier_batches = [
            b
            for b in batches
            if b["office"] == batch["office"] and b["day"] < batch["day"]
        ]
        return any(
            other["arrived"] == run_date + timedelta(days=1)
            for other in earlier_batches
        )

    loaded, run_dates, flags = [], defaultdict(list), defaultdict(dict)
    for run_date in sorted({batch["arrived"] for batch in batches}):
        loaded = [
            b
            for b in batches
            if b in loaded or b["arrived"] <= run_date and not is_blocked(b, run_date)
        ]
        for row in run_definition(
            "flagged_operations",
            write_batches_as_feeds(tmp_path / str(run_date), loaded),
        ):
            run_dates[row[:7]].append(run_date)
            flags[row[:7]] = dict.fromkeys(row[-1], run_date) | flags[row[:7]]
    expected = [
        (
            *key,
            run_dates[key][0],
            ",".join(sorted(flag_dates)) or None,
            min(flag_dates.values(), default=None),
        )
        for key, flag_dates in flags.items()
    ]
    assert any(
        flagged_on and flagged_on > loaded_on
        for *_, loaded_on, _, flagged_on in expected
    )
    assert to_multiset(offices.inbox_late_deliveries(spark, inbox_dir)) == to_multiset(
        expected
    )


def test_repaired_rows_load_once_and_flag_adjacent_transactions(spark, tmp_path):
    repairable = make_transaction(
        "mended", "28.02.2024T10:00:00", "1 000,50 р.", terminal="south"
    )
    unrepairable = make_transaction("hopeless", "28/02/2024 10:00:00")
    transactions = [
        make_transaction("before", "2024-02-28 09:30:00"),
        make_transaction("before", "2024-02-28T09:30:00"),
        make_transaction("after", "2024-02-28 10:30:00"),
        *[repairable, repairable, unrepairable],
        make_transaction("not run yet", "2024-02-29T10:00:00", delivered=DAY_2),
    ]
    folder = write_feeds(
        tmp_path, transaction_feed=transactions, **make_single_client_feeds()
    )
    warehouse = Warehouse(spark)
    assert to_multiset(
        reprocess_quarantine(spark, folder, warehouse.folder.root)
    ) == to_multiset(
        [
            ("before", "card", DAY_1, "known", datetime(2024, 2, 28, 9, 30), 10, None),
            *[
                (
                    "mended",
                    "card",
                    DAY_1,
                    "loaded",
                    datetime(2024, 2, 28, 10),
                    Decimal("1000.5"),
                    "3",
                )
            ]
            * 2,
            ("hopeless", "card", DAY_1, "refused", None, None, None),
        ]
    )
    redelivered = [
        make_transaction("mended", "2024-02-28 10:00:00", "1000.50", terminal="south"),
        unrepairable,
    ]
    load_redelivery(warehouse, create_df(spark, TRANSACTION_FEED, redelivered))
    assert daily.run_pending_days(warehouse, Feeds(spark, folder)) == []
    assert to_multiset(warehouse.read(QUARANTINE)) == to_multiset(
        [(*unrepairable, "bad_time")]
    )
    assert warehouse.read(FACT_TRANSACTIONS).count() == 3
    report_df = warehouse.read(FRAUD_REPORT).select("event_dt", "event_type")
    assert to_multiset(report_df) == to_multiset(
        (datetime(2024, 2, 28, 10, minute), "3") for minute in (0, 30)
    )
