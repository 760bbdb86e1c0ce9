"""Test that a micro-batch merges only the stored sessions its transactions can affect."""

from __future__ import annotations

from cardwarden.schemas import TRANSACTION_FEED
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming import sessions
from tests.support import to_multiset, create_df, make_transaction


def test_late_transaction_merges_long_and_short_sessions(spark, monkeypatch):
    input_counts = []
    with_episode = sessions.with_episode

    def spy(intervals_df, *args):
        input_counts.append(intervals_df.count())
        return with_episode(intervals_df, *args)

    monkeypatch.setattr(sessions, "with_episode", spy)
    times = [f"{hour}:{minute}0" for hour in (10, 11, 12) for minute in (0, 2, 4)]
    first_batch = [
        make_transaction(time, f"2024-02-28 {time}:00")
        for time in [*times, "13:20", "20:00"]
    ]
    late_batch = [
        make_transaction("late", "2024-02-28 13:00:00"),
        make_transaction("x", "2024-02-28 20:00:00", card="other"),
    ]
    warehouse = Warehouse(spark)
    for rows in (first_batch, late_batch):
        with warehouse.load() as load:
            sessions.update_sessions(load, create_df(spark, TRANSACTION_FEED, rows))
    changes_df = load.written(sessions.CARD_SESSIONS).select(
        "card_num", "operations", "change"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("card", 9, -1), ("card", 1, -1), ("card", 11, 1), ("other", 1, 1)]
    )
    assert input_counts == [11, 4]
