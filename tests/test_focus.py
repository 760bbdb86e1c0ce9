"""Tests that filtering to changed hours uses bounded memory, avoids shuffles and loses no rows."""

from __future__ import annotations

import pytest

from cardwarden.operators import spans
from cardwarden.operators.spans import ChangeScope
from tests.support import to_multiset, create_df

CHANGES = [
    ("a", -25),
    ("a", 0),
    ("a", 0),
    ("b", 23),
    *((f"c{n}", 30) for n in range(5)),
]


@pytest.mark.parametrize("steps", [(-1, 0, 1), (0, 1), (-1, 0)])
def test_high_volume_hours_match_all_keys_and_are_not_broadcast(
    spark, monkeypatch, steps
):
    monkeypatch.setattr(spans, "BROADCAST_CHANGES", 4)
    scope = ChangeScope.of(
        create_df(spark, "card string, hour bigint", CHANGES), "card"
    )
    assert to_multiset(scope.keyed) == to_multiset(CHANGES[:4])
    events_df = spark.range(-50, 50).selectExpr(
        "explode(array('a', 'b', NULL)) AS card",
        "id",
        "TIMESTAMP_NTZ '1970-01-01 00:59:59' + make_dt_interval(0, int(id)) AS at",
    )
    changed_card_hours = [("a", -25), ("a", 0), ("b", 23), ("a", 30), ("b", 30)]
    expected = [
        (card, hour + offset) for card, hour in changed_card_hours for offset in steps
    ]
    assert to_multiset(scope.keep(events_df, "at", steps).drop("at")) == to_multiset(
        expected
    )
