"""Test the prefilter for a client's transactions close in time but differing in card and city."""

from __future__ import annotations

from datetime import datetime, timedelta

from cardwarden.operators.witnesses import filter_witness_candidates
from tests.support import to_multiset, create_df

CARD_USAGE_SCHEMA = (
    "client_id string, card_num string, terminal_city string, event_dt timestamp_ntz"
)


def at(offset_seconds: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(seconds=offset_seconds)


def test_non_conflicting_rows_are_dropped_unless_client_is_hot(harsh_spark):
    candidate_rows = [
        ("limit", "a", "north", at(0)),
        ("limit", "b", "south", at(3600)),
        *[("tied", "a", "north", at(0)), ("tied", "b", "south", at(0))] * 2,
        *[("hot", "a", "north", at(n)) for n in range(100)],
    ]
    excluded_rows = [
        ("limit", "a", "north", at(7201)),
        ("one card", "a", "north", at(0)),
        ("one card", "a", "south", at(1)),
        ("one city", "a", "north", at(0)),
        ("one city", "b", "north", at(1)),
    ]
    assert to_multiset(
        filter_witness_candidates(
            create_df(harsh_spark, CARD_USAGE_SCHEMA, candidate_rows + excluded_rows),
            3600,
        )
    ) == to_multiset(candidate_rows)
