"""Test that the blacklist stream joins owners only to transactions on blacklisted cards."""

from __future__ import annotations

from cardwarden.streaming import blacklist
from tests.support import to_multiset, run_definition
from tests.thinning import spy_on_step, write_bank_feeds


def test_owner_join_includes_only_blacklisted_cards(spark, tmp_path, monkeypatch):
    joined_cards = spy_on_step(monkeypatch, blacklist, "with_owner", "card_num")
    folder = write_bank_feeds(tmp_path, listed=True)
    hits = to_multiset(blacklist.stream_blacklist_hits(spark, folder))
    assert hits == to_multiset(run_definition("stream_blacklist_hits", folder))
    assert hits.total() == 2
    assert set().union(*joined_cards) == {"card"}
