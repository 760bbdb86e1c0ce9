"""Tests for the nightly run, which builds the owner lookup and evaluates the rules only once."""

from __future__ import annotations

from cardwarden.plans import star
from cardwarden.plans.report import update_report
from cardwarden.plans.steps import STAR_STEPS, run_steps
from cardwarden.schemas import FRAUD_REPORT
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    DAY_1,
    to_multiset,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)


def test_rules_run_once_for_report_and_audit(spark, tmp_path, monkeypatch):
    calls = []
    audited_rows = []
    original_fn = star.flag_operations
    monkeypatch.setattr(
        star, "flag_operations", lambda *args: calls.append(1) or original_fn(*args)
    )
    transactions = [
        make_transaction("a", "2024-02-28 10:00:00"),
        make_transaction("b", "2024-02-28 10:01:00", terminal="south"),
    ]
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path, transaction_feed=transactions, **make_single_client_feeds()
        ),
    )
    with Warehouse(spark).load() as load:
        run_steps(load, feeds, STAR_STEPS, [DAY_1])
        update_report(
            load,
            None,
            DAY_1,
            lambda _, flagged_df, day: audited_rows.extend(flagged_df.collect()),
        )
    assert [(row.trans_id, row.city_fraud) for row in audited_rows] == [("b", True)]
    assert to_multiset(load.read(FRAUD_REPORT).select("event_type")) == to_multiset(
        [("3",)]
    )
    assert len(calls) == 1
