"""Tests that transactions are shuffled as little as possible between the feed and the rules."""

from __future__ import annotations

from datetime import datetime

import pytest
from cardwarden.schemas import Table, by_event_day
from cardwarden.storage import warehouse as storage
from cardwarden.storage.warehouse import Warehouse
from tests.support import to_multiset, create_df

EVENTS = Table("EVENTS", ("name string", "at timestamp_ntz"), by_event_day("at"))


def test_bulk_append_shuffles_all_but_largest_partitions(spark, monkeypatch):
    monkeypatch.setattr(storage, "UNGATHERED_PARTITIONS", 1)
    monkeypatch.setattr(storage, "WRITERS_PER_PARTITION", 1)
    events = [(str(n), datetime(2024, 3, 4 if n % 3 else 5)) for n in range(90)] + [
        ("x", None)
    ]
    events_df = create_df(spark, EVENTS, events).repartition(3, "name")
    with Warehouse(spark).load() as load:
        load.append_bulk(EVENTS, events_df, events_df)
    assert to_multiset(load.read(EVENTS)) == to_multiset(events)
    files = [
        load.read(EVENTS, {day}).inputFiles() for day in ("2024-03-04", "2024-03-05")
    ]
    assert list(map(len, files)) == [3, 1]
