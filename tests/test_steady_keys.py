"""Test that the SCD2 history load skips keys the current dimension found to be unchanged."""

from __future__ import annotations

from cardwarden.plans import steps
from cardwarden.schemas import CARDS
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse
from tests.support import DAY_1, DAY_2, DAY_3, to_multiset, run_definition, write_feeds
from tests.thinning import spy_on_step


def test_unchanged_keys_are_compared_once_per_day(spark, tmp_path, monkeypatch):
    compared_keys = spy_on_step(monkeypatch, steps, "apply_snapshot", "card_num")
    snapshots = {
        DAY_1: {"steady": "a", "blank": None, "moved": "a", "back": "a", "gone": None},
        DAY_2: {"steady": "a", "blank": None, "moved": None, "new": None},
        DAY_3: {"steady": "a", "blank": None, "moved": None, "new": None, "back": "a"},
    }
    rows = [
        (*card, None, None, day)
        for day, cards in snapshots.items()
        for card in cards.items()
    ]
    feed_dir = write_feeds(tmp_path, card_snapshots=rows)
    warehouse = Warehouse(spark)
    dimension_steps = [steps.history_step(CARDS), steps.current_step(CARDS)]
    steps.load_day_by_day(warehouse, Feeds(spark, feed_dir), dimension_steps)
    history_df = warehouse.read(CARDS.history).drop("feed_date")
    assert to_multiset(history_df) == to_multiset(
        run_definition("scd2_cards", feed_dir)
    )
    assert compared_keys == [set(), {"moved", "back", "gone"}, {"back", "gone"}]
