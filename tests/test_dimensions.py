from __future__ import annotations

from datetime import date, datetime
from random import Random

import pytest

from cardwarden.operators.current import upsert
from cardwarden.operators.history import apply_snapshot, build_history, history_as_of
from cardwarden.plans import loads, staging
from cardwarden.plans.steps import current_step, history_step, run_steps
from cardwarden.schemas import ACCOUNTS, CARDS, OPEN_END, quarantine_table
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    FAR_FUTURE_TIMESTAMP,
    to_multiset,
    run_definition,
    create_df,
    write_feeds,
)

DAYS = [date(2024, 3, day) for day in (1, 2, 3, 5, 6)]


def make_card_row(
    key: str | None, account: str | None, day: int, edited: date | None = None
) -> tuple:
    return key, account, None, edited, date(2024, 3, day)


def test_history_tracks_update_single_delete_and_reinsert(spark):
    rows = [
        make_card_row("c", "A", 1),
        make_card_row("c", None, 2),
        make_card_row(None, "A", 3),
        make_card_row("c", None, 6),
    ]
    history_df = build_history(create_df(spark, CARDS.feed, rows), CARDS, DAYS)
    assert to_multiset(history_df.drop("feed_date")) == to_multiset(
        [
            ("c", "A", 0, datetime(2001, 1, 1), datetime(2024, 3, 1, 23, 59, 59)),
            ("c", None, 0, datetime(2024, 3, 2), datetime(2024, 3, 2, 23, 59, 59)),
            ("c", None, 1, datetime(2024, 3, 3), datetime(2024, 3, 5, 23, 59, 59)),
            ("c", None, 0, datetime(2024, 3, 6), FAR_FUTURE_TIMESTAMP),
        ]
    )


def test_history_as_of_reconstructs_earlier_state(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    raw_df = feeds.read(CARDS.feed)
    feed_dates = feeds.dates(CARDS.feed)
    expected_df = build_history(
        filter_by_feed_dates(raw_df, feed_dates[:4]), CARDS, feed_dates[:4]
    )
    assert to_multiset(
        history_as_of(build_history(raw_df, CARDS, feed_dates), feed_dates[3])
    ) == to_multiset(expected_df)


def test_reapplying_latest_snapshot_is_idempotent(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    raw_df = feeds.read(CARDS.feed)
    feed_dates = feeds.dates(CARDS.feed)
    latest_df = filter_by_feed_dates(raw_df, feed_dates[-1:])
    open_versions_df = build_history(raw_df, CARDS, feed_dates).filter(
        f"effective_to = {OPEN_END}"
    )
    assert to_multiset(
        apply_snapshot(open_versions_df, latest_df, CARDS, feed_dates[-1])
    ) == to_multiset(open_versions_df)
    current_df = loads.scd1_merge_cards(spark, awkward_dir)
    assert to_multiset(upsert(current_df, latest_df, CARDS)) == to_multiset(current_df)


@pytest.mark.parametrize("seed", [1, 2])
def test_handles_out_of_order_snapshots(spark, awkward_dir, seed):
    feeds = Feeds(spark, awkward_dir)
    warehouse = Warehouse(spark)
    feed_dates = feeds.dates(ACCOUNTS.feed)
    for day in Random(seed).sample(feed_dates, len(feed_dates)):
        with warehouse.load() as load:
            run_steps(
                load, feeds, [history_step(ACCOUNTS), current_step(ACCOUNTS)], [day]
            )
    history_df = warehouse.read(ACCOUNTS.history).drop("feed_date")
    assert to_multiset(history_df) == to_multiset(
        run_definition("scd2_accounts", awkward_dir)
    )
    assert to_multiset(warehouse.read(ACCOUNTS.current)) == to_multiset(
        run_definition("scd1_merge_accounts", awkward_dir)
    )


def test_staging_keeps_latest_record_and_stores_rejects_once(spark, tmp_path):
    latest_row = make_card_row("c", "A", 1, edited=DAYS[0])
    conflicting_row = make_card_row("c", "Z", 1)
    null_key_row = make_card_row(None, "A", 1)
    folder = write_feeds(
        tmp_path / "feeds",
        card_snapshots=[latest_row, latest_row, conflicting_row, null_key_row],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        counts_df = staging.stage_snapshots(spark, folder, warehouse.folder.root)
    assert to_multiset(counts_df) == to_multiset([("cards", DAYS[0], 4, 1, 1, 1, 1)])
    assert to_multiset(warehouse.read(CARDS.staging)) == to_multiset([latest_row])
    assert to_multiset(warehouse.read(staging.conflicts_table(CARDS))) == to_multiset(
        [(*conflicting_row, "conflicting_row")]
    )
    assert to_multiset(warehouse.read(quarantine_table(CARDS.feed))) == to_multiset(
        [(*null_key_row, "missing_key")]
    )
