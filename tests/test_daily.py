from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from cardwarden.operators.staging import valid_transactions
from cardwarden.plans import daily, detection, loads, staging
from cardwarden.plans.registry import REGISTERED_TABLES, create_tables, row_counts
from cardwarden.plans.report import build_fraud_report
from cardwarden.plans.steps import OPERATIONS_STEP, read_duplicate_candidates, run_steps
from cardwarden.schemas import (
    BLACKLIST_FEED,
    CARDS,
    FRAUD_REPORT,
    REGISTRY,
    TRANSACTION_FEED,
    quarantine_table,
)
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import STAGING_DIR, Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    run_definition,
    create_df,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)

PERSON = ("0000 000001", "Last First Middle", "phone")
MALFORMED_TRANSACTION = make_transaction("bad", "soon")
TRANSACTIONS = [
    make_transaction("last year", "2023-06-01 12:00:00"),
    make_transaction("morning", "2024-02-28 06:00:00"),
    make_transaction("noon", "2024-02-28 12:00:00"),
    make_transaction("late", "2024-02-28 11:30:00", terminal="south", delivered=DAY_2),
    make_transaction("next day", "2024-02-29 12:00:00", delivered=DAY_2),
    MALFORMED_TRANSACTION,
]
LATE_FINDING = (datetime(2024, 2, 28, 12), *PERSON, "3", DAY_2)


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    client_feeds = make_single_client_feeds([DAY_1, DAY_2])
    return Feeds(
        spark,
        write_feeds(tmp_path / "feeds", transaction_feed=TRANSACTIONS, **client_feeds),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_interrupted_day_is_not_committed_and_completes_on_next_run(
    spark, feeds, warehouse
):
    def fail_on_second_day(_, day):
        if day == DAY_2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        daily.run_pending_days(warehouse, feeds, gate=fail_on_second_day)
    assert dict(row_counts(warehouse.latest()).collect())["DWH_FACT_TRANSACTIONS"] == 3

    assert daily.run_pending_days(warehouse, feeds) == [DAY_2]
    final_version = warehouse.latest()
    assert daily.run_pending_days(warehouse, feeds) == []
    assert warehouse.latest().number == final_version.number

    assert to_multiset(final_version.read(FRAUD_REPORT)) == to_multiset([LATE_FINDING])
    assert to_multiset(final_version.read(CARDS.current)) == to_multiset(
        [("card", "account", None, None, DAY_2)]
    )
    assert to_multiset(
        final_version.read(quarantine_table(TRANSACTION_FEED))
    ) == to_multiset([(*MALFORMED_TRANSACTION, "bad_time")])
    assert to_multiset(final_version.read(REGISTRY)) == to_multiset(
        (table.name, datetime(2024, 2, 29)) for table in REGISTERED_TABLES
    )
    assert not list(Path(warehouse.folder.path(STAGING_DIR)).glob("*"))
    warehouse_fraud_df = detection.detect_city_fraud(spark, warehouse.folder.root)
    assert to_multiset(warehouse_fraud_df) == to_multiset(
        detection.detect_city_fraud(spark, feeds.folder)
    )


@pytest.mark.parametrize(
    ("broadcast_lines", "compared"), [(0, ["morning", "same hour"]), (1, ["morning"])]
)
def test_prunes_duplicate_candidates_for_redelivered_row(
    spark, tmp_path, broadcast_lines, compared
):
    transactions = [*TRANSACTIONS, make_transaction("same hour", "2024-02-28 06:59:59")]
    feeds = Feeds(spark, write_feeds(tmp_path, transaction_feed=transactions))
    with Warehouse(spark).load() as load:
        run_steps(load, feeds, [OPERATIONS_STEP], [DAY_1])
    redelivered_df = create_df(
        spark, TRANSACTION_FEED, [TRANSACTIONS[1], MALFORMED_TRANSACTION]
    )
    candidates_df = read_duplicate_candidates(
        load, valid_transactions(redelivered_df), broadcast_lines
    )
    assert sorted(row.trans_id for row in candidates_df.collect()) == compared


def test_backdated_blacklist_entry_flags_transactions_of_any_age(spark, tmp_path):
    client_feeds = make_single_client_feeds([DAY_1, DAY_2])
    client_feeds["blacklist_feed"].append(("0000 000001", "1.1.99", DAY_2))
    folder = write_feeds(
        tmp_path, transaction_feed=[TRANSACTIONS[0], TRANSACTIONS[4]], **client_feeds
    )
    assert to_multiset(daily.daily_fraud_run(spark, folder)) == to_multiset(
        (event_time, *PERSON, "1", DAY_2)
        for event_time in (datetime(2023, 6, 1, 12), datetime(2024, 2, 29, 12))
    )


def test_restaging_changed_feed_overwrites_quarantined_rows(spark, tmp_path, warehouse):
    def stage_feeds(name: str, invalid_ids: set[int], row_count: int) -> None:
        ids = range(row_count)
        folder = write_feeds(
            tmp_path / name,
            transaction_feed=[
                make_transaction(
                    str(n), "?" if n in invalid_ids else f"{DAY_1} 10:00:00"
                )
                for n in ids
            ],
            blacklist_feed=[
                (str(n), "?" if n in invalid_ids else "1.1.24", DAY_1) for n in ids
            ],
            card_snapshots=[
                (None if n in invalid_ids else str(n), str(n), None, None, DAY_1)
                for n in ids
            ],
        )
        for job in (
            staging.stage_transactions,
            staging.stage_blacklist,
            staging.stage_snapshots,
        ):
            job(spark, folder, warehouse.folder.root)

    stage_feeds("first", invalid_ids={1}, row_count=2)
    stage_feeds("second", invalid_ids={2, 3}, row_count=4)
    for feed, staging_table, id_column in [
        (TRANSACTION_FEED, staging.STAGED_TRANSACTIONS, "transaction_id"),
        (BLACKLIST_FEED, staging.STAGED_BLACKLIST, "passport"),
        (CARDS.feed, CARDS.staging, "account"),
    ]:
        assert sorted(row[0] for row in warehouse.read(staging_table).collect()) == [
            "0",
            "1",
        ]
        assert to_multiset(
            warehouse.read(quarantine_table(feed)).select(id_column)
        ) == to_multiset(["2", "3"])


def test_detects_fraud_in_transactions_loaded_by_another_job(spark, feeds, warehouse):
    daily.run_business_date(warehouse, feeds, "28022024")
    loads.load_transaction_fact(spark, feeds.folder, warehouse.folder.root)
    daily.run_pending_days(warehouse, feeds)
    assert to_multiset(warehouse.read(FRAUD_REPORT)) == to_multiset([LATE_FINDING])


def test_loads_only_requested_date(spark, awkward_dir):
    expected = run_definition(
        "build_fraud_report", awkward_dir, delivered="feed_date = '2024-03-01'"
    )
    assert expected
    assert to_multiset(daily.run_for_given_date(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_missing_feed_is_reported_and_nothing_is_written(spark, tmp_path, warehouse):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", **make_single_client_feeds()))
    with pytest.raises(
        daily.MissingFeedError, match="of transaction_feed for 2024-02-28"
    ):
        daily.run_business_date(warehouse, feeds, "28/02/2024")
    assert daily.run_pending_days(warehouse, feeds) == []
    assert not Path(warehouse.folder.root).exists()


def test_registry_creation_is_idempotent(warehouse):
    create_tables(warehouse)
    create_tables(warehouse)
    (version,) = warehouse.versions()
    assert all(version.has(table) for table in REGISTERED_TABLES)
    assert {row.last_update for row in version.read(REGISTRY).collect()} == {
        datetime(2001, 1, 1)
    }


@pytest.mark.parametrize(
    "job",
    [
        build_fraud_report,
        staging.stage_transactions,
        staging.quarantine_transactions,
        staging.stage_blacklist,
        loads.load_transaction_fact,
        loads.scd2_cards,
    ],
)
def test_job_is_idempotent(spark, feeds, warehouse, job):
    first, second = (
        to_multiset(job(spark, feeds.folder, warehouse.folder.root)) for _ in range(2)
    )
    assert first
    assert first == second
