"""Tests that appending transactions runs a full-row comparison only on candidate duplicates."""

from __future__ import annotations

from cardwarden.operators import facts
from cardwarden.streaming.facts import stream_transaction_fact
from tests.support import (
    DAY_2,
    to_multiset,
    run_definition,
    make_transaction,
    write_feeds,
)
from tests.thinning import spy_on_step


def test_unique_transactions_skip_full_comparison(spark, tmp_path, monkeypatch):
    compared_ids = spy_on_step(monkeypatch, facts, "unseen", "trans_id")
    event_time = "2024-02-28 10:00:00"
    transactions = [
        make_transaction(trans_id, event_time)
        for trans_id in ("single", "twice", "twice", "resent")
    ]
    transactions += [
        make_transaction(trans_id, event_time, "10,00", delivered=DAY_2)
        for trans_id in ("resent", "late")
    ]
    folder = write_feeds(tmp_path, transaction_feed=transactions)
    fact_df = stream_transaction_fact(spark, folder)
    assert to_multiset(fact_df) == to_multiset(
        run_definition("stream_transaction_fact", folder)
    )
    assert compared_ids == [{"twice"}, {"resent"}]


def test_fingerprint_collisions_do_not_drop_transactions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(facts, "FINGERPRINT_BITS", 8)
    fact_df = stream_transaction_fact(spark, awkward_dir)
    assert to_multiset(fact_df) == to_multiset(
        run_definition("stream_transaction_fact", awkward_dir)
    )
