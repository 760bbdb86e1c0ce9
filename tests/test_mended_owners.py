"""Test that reprocessing outcomes require owner lookups only for the cards in repaired rows."""

from __future__ import annotations

from cardwarden.plans import star
from cardwarden.plans.redelivery import reprocess_quarantine
from tests.support import (
    DAY_1,
    to_multiset,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)
from tests.thinning import spy_on_step


def test_outcomes_resolve_owners_only_for_repaired_rows(spark, tmp_path, monkeypatch):
    resolved_cards = spy_on_step(monkeypatch, star, "card_owners", "card_num")
    feeds = make_single_client_feeds(contract=DAY_1)
    feeds["card_snapshots"].append(("spare", "account", None, None, DAY_1))
    # The malformed timestamp is synthetic test data.
    folder = write_feeds(
        tmp_path,
        transaction_feed=[make_transaction("slip", "2024-02-28T10:00:00")],
        **feeds,
    )
    outcomes_df = reprocess_quarantine(spark, folder).select(
        "trans_id", "outcome", "event_types"
    )
    assert to_multiset(outcomes_df) == to_multiset([("slip", "loaded", "2")])
    assert resolved_cards[-1] == {"card"}
