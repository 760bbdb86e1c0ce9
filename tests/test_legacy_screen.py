"""Test that the rule version comparison joins and sorts only transactions that could be flagged."""

from __future__ import annotations

from cardwarden.legacy import rules
from tests.support import to_multiset, run_definition
from tests.thinning import (
    PROBING_TRANSACTIONS,
    CITY_CHANGE_TRANSACTIONS,
    ids,
    spy_on_step,
    write_bank_feeds,
)


def test_legacy_rules_process_only_candidate_cards(spark, tmp_path, monkeypatch):
    windowed_ids = spy_on_step(monkeypatch, rules, "with_card_context", "trans_id")
    joined_cards = spy_on_step(monkeypatch, rules, "join_operations", "card_num")
    folder = write_bank_feeds(tmp_path, listed=True)
    comparison_df = rules.compare_rule_versions(spark, folder)
    assert to_multiset(comparison_df) == to_multiset(
        run_definition("compare_rule_versions", folder)
    )
    assert windowed_ids == [ids(CITY_CHANGE_TRANSACTIONS + PROBING_TRANSACTIONS)]
    assert joined_cards[:2] == [{"card"}, set()]
