"""Test that report updates filter out transactions that cannot trigger a rule."""

from __future__ import annotations

from datetime import date

from cardwarden.plans import star
from cardwarden.plans.daily import daily_fraud_run, warehouse_backfill
from tests.support import (
    to_multiset,
    run_definition,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)
from tests.thinning import (
    PROBING_TRANSACTIONS,
    CITY_CHANGE_TRANSACTIONS,
    ids,
    spy_on_step,
    write_bank_feeds,
)


def test_backfill_skips_benign_transactions(spark, tmp_path, monkeypatch):
    evaluated_ids = spy_on_step(monkeypatch, star, "flag_operations", "trans_id")
    feed_dir = write_bank_feeds(tmp_path)
    assert to_multiset(warehouse_backfill(spark, feed_dir)) == to_multiset(
        run_definition("warehouse_backfill", feed_dir)
    )
    assert evaluated_ids == [ids(CITY_CHANGE_TRANSACTIONS + PROBING_TRANSACTIONS)]


def test_future_dated_transaction_after_passport_expiry_is_flagged(spark, tmp_path):
    transactions = [
        make_transaction("now", "2024-02-28 10:00:00"),
        make_transaction("ahead", "2030-01-01 10:00:00"),
    ]
    feeds = make_single_client_feeds(passport=date(2029, 1, 1))
    report_df = daily_fraud_run(
        spark, write_feeds(tmp_path, transaction_feed=transactions, **feeds)
    )
    assert [(row.event_dt.year, row.event_type) for row in report_df.collect()] == [
        (2030, "1")
    ]
