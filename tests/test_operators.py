"""Compare the skew-safe operators with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random
from statistics import median

import pytest

from cardwarden.operators import similarity
from cardwarden.operators.medians import twice_median
from cardwarden.operators.sequences import Neighbour, backward_fill, with_neighbours
from cardwarden.operators.similarity import candidate_pairs, find_similar_pairs
from cardwarden.operators.skew import HotKeys
from cardwarden.operators.witnesses import count_witnesses
from tests.support import to_multiset, create_df

START = datetime(1969, 12, 31, 23)


@pytest.mark.parametrize("in_bursts", [False, True])
@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", None]])
def test_with_neighbours_spans_buckets_and_skips_nulls(spark, hot, in_bursts):
    rng = Random(1)
    seconds = [
        0,
        0,
        0,
        1,
        299,
        300,
        301,
        900,
        3600,
        3601,
        10**6,
        *range(4000, 40_000, 1500),
    ]
    rows = sorted(
        (
            START + timedelta(seconds=rng.choice(seconds)),
            n,
            rng.choice(["a", "b", None]),
            sparse,
        )
        for n in range(400)
        for sparse in [rng.choice([n, None])]
    )
    neighbours = {
        "x": Neighbour("n", -1),
        "y": Neighbour("n", -3),
        "z": Neighbour("sparse", -2),
    }
    neighbours["w"] = Neighbour("sparse", 1)

    def get_neighbour(row: tuple, column: str, offset: int) -> int | None:
        col_idx = 1 if column == "n" else 3
        values = [
            other[col_idx]
            for other in rows
            if other[2] == row[2] and other[col_idx] is not None
        ]
        position = -1 if row[col_idx] is None else values.index(row[col_idx]) + offset
        return values[position] if 0 <= position < len(values) else None

    input_df = create_df(
        spark, "time timestamp_ntz, n int, key string, sparse int", rows
    )
    result_df = with_neighbours(
        input_df, "key", ["time", "n"], neighbours, HotKeys({"key": hot}, in_bursts)
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *(get_neighbour(row, *spec) for spec in neighbours.values()))
        for row in rows
    )


def test_duplicate_rows_are_ordered_consistently_across_windows(spark):
    rows = [
        (START + timedelta(hours=n), n, "a") for n in range(5) for _ in range(n + 1)
    ]
    neighbours = {f"back_{offset}": Neighbour("n", -offset) for offset in (1, 2, 3)}
    input_df = create_df(spark, "time timestamp_ntz, n int, key string", rows)
    values = [None] * 3 + [n for _, n, _ in rows]
    result_df = with_neighbours(
        input_df, "key", ["time"], neighbours, HotKeys({"key": ["a"]})
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, *reversed(values[i : i + 3])) for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    "hot", [HotKeys(), HotKeys({"key": ["a"]}), HotKeys({"key": ["a"]}, True)]
)
def test_backward_fill_handles_gaps_of_any_length(spark, hot):
    rng = Random(5)
    rows = [
        (
            START + timedelta(seconds=20 * n),
            rng.choice("ab"),
            n if rng.random() < 0.1 else None,
        )
        for n in range(600)
    ]
    expected = [
        (
            time,
            key,
            next(
                (
                    v
                    for _, other_key, v in rows[i:]
                    if other_key == key and v is not None
                ),
                None,
            ),
        )
        for i, (time, key, _) in enumerate(rows)
    ]
    input_df = create_df(spark, "time timestamp_ntz, key string, value int", rows)
    assert to_multiset(
        backward_fill(input_df, "key", ["time"], "value", hot)
    ) == to_multiset(expected)


@pytest.mark.parametrize("times", [3, 40])
def test_count_witnesses_returns_count_and_gap_to_latest(spark, times):
    rng, event_counts = Random(2), Counter()
    # Most events share a card or a city, which produces long runs without a witness.
    card_city_pairs = [("c1", "x")] * 3 + [
        ("c1", "y"),
        ("c2", "x"),
        ("c1", "z"),
        ("c3", "x"),
    ] * 4
    for client, _ in product(map(str, range(60)), range(50)):
        card, city = rng.choice([*card_city_pairs, ("c2", "y"), ("c3", "z")])
        time = START + timedelta(seconds=rng.randrange(times) * 400 + rng.randrange(2))
        event_counts[client, card, time, city] += 1
    expected = []
    for client, card, time, city in event_counts:
        gaps = [
            (time - other_time).total_seconds()
            for other_client, other_card, other_time, other_city in event_counts.elements()
            if other_client == client and other_card != card and other_city != city
        ]
        if recent_gaps := [gap for gap in gaps if 0 <= gap <= 3600]:
            expected.append(
                (client, card, time, city, len(recent_gaps), min(recent_gaps))
            )
    key_schema = "client_id string, card_num string, event_dt timestamp_ntz, terminal_city string"
    input_df = create_df(
        spark,
        f"{key_schema}, count int",
        [(*event, n) for event, n in event_counts.items()],
    )
    assert to_multiset(count_witnesses(input_df, 3600)) == to_multiset(expected)


def test_medians_are_exact_across_buckets(spark):
    rng, groups = Random(3), defaultdict(list)
    values = [-(10**10), -65_537, -1, 0, 1, 65_535, 65_536, 131_072, 10**10]
    for _ in range(400):
        groups[str(rng.randrange(80))].append(rng.choice(values))
    histogram = [
        (key, *value_count)
        for key in groups
        for value_count in Counter(groups[key]).items()
    ]
    input_df = create_df(spark, "key string, value bigint, count bigint", histogram)
    assert to_multiset(
        twice_median(input_df, ["key"], "value", "twice")
    ) == to_multiset(
        (key, len(group), int(2 * median(group))) for key, group in groups.items()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 8, 1000])
def test_finds_all_pairs_within_edit_distance_two(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = Random(4)
    alphabet = "aбв😀defg"
    groups = defaultdict(set)
    for length in range(30):
        base = "".join(rng.choices(alphabet, k=length))
        for _ in range(35):
            text = base
            for _ in range(rng.randint(0, 2)):
                position = rng.randint(0, len(text))
                inserted = rng.choice(["", rng.choice(alphabet)])
                num_removed = rng.randint(0, 1)
                text = text[:position] + inserted + text[position + num_removed :]
            groups[length].add(text)
    expected = [
        (group, *pair, distance)
        for group, texts in groups.items()
        for pair in combinations(sorted(texts, key=lambda text: (len(text), text)), 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    input_df = create_df(
        spark,
        "born int, name string",
        [(g, text) for g in groups for text in groups[g]],
    )
    assert to_multiset(find_similar_pairs(input_df, "born", "name")) == to_multiset(
        expected
    )


def test_common_given_name_does_not_inflate_candidate_pairs(spark):
    rng = Random(6)
    names = {
        "".join(rng.choices("абвгдежзиклмнопрст", k=7)) + "ивансергеевич"
        for _ in range(3000)
    }
    input_df = create_df(spark, "born int, name string", [(0, name) for name in names])
    assert candidate_pairs(input_df, "born", "name").count() < 2 * len(names)
