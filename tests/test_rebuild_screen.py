"""Test that rebuilding the findings filters out transactions that cannot trigger a rule."""

from __future__ import annotations

import pytest

from cardwarden.operators import sieve
from cardwarden.operators.rules import ALL_RULES
from cardwarden.plans import star
from cardwarden.quality.corrections import report_corrections
from tests.support import to_multiset, run_definition
from tests.thinning import (
    PROBING_TRANSACTIONS,
    CITY_CHANGE_TRANSACTIONS,
    ids,
    spy_on_step,
    write_bank_feeds,
)


def test_rebuild_skips_benign_transactions(spark, tmp_path, monkeypatch):
    evaluated_ids = spy_on_step(monkeypatch, star, "flag_operations", "trans_id")
    feed_dir = write_bank_feeds(tmp_path)
    assert to_multiset(report_corrections(spark, feed_dir)) == to_multiset(
        run_definition("report_corrections", feed_dir)
    )
    assert evaluated_ids[-1] == ids(CITY_CHANGE_TRANSACTIONS + PROBING_TRANSACTIONS)


@pytest.mark.parametrize("words", [2, sieve.WORDS])
def test_prefiltering_does_not_change_findings(spark, awkward_dir, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    unfiltered_star = star.open_stored_star(spark, awkward_dir)
    assert to_multiset(unfiltered_star.screened().findings(ALL_RULES)) == to_multiset(
        unfiltered_star.findings(ALL_RULES)
    )
