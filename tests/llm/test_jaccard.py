from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import jaccard
from cardwarden.llm.incidence import (
    count_pairwise_overlaps,
    count_shared_shingles,
    hash_shingles,
)
from cardwarden.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_copies,
    near_copy_components,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    run_definition_on_documents,
    create_documents_df,
    generate_text,
)
from tests.support import to_multiset


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    texts: list[str], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    return [
        (n, len(shingle_sets[n]), min(component))
        for n, component in enumerate(
            find_connected_components(len(shingle_sets), edges)
        )
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@given(st.text("abAÉé \t\n\x0b\x1c\xa0", max_size=60), st.integers(1, 5))
def test_returns_one_hash_per_distinct_shingle(text, width):
    assert len(hash_shingles(text.encode(), width)) == len(shingles(text, width))


@settings(deadline=None)
@given(
    *[st.lists(st.sets(st.integers(-9, 9)), max_size=6)] * 2, st.sampled_from([1, 700])
)
def test_pairwise_overlaps_match_set_intersection_sizes(left, right, width):
    def build_block(rows):
        expanded_rows = [
            [column * width + n for column in row for n in range(width)] for row in rows
        ]
        return pa.array(expanded_rows, pa.list_(pa.int64()))

    expected = [[width * len(a & b) for b in right] for a in left]
    assert (
        count_pairwise_overlaps(build_block(left), build_block(right)).tolist()
        == expected
    )


def test_counts_shared_shingles_within_and_across_partitions(spark):
    texts = [
        f"{generate_text(30, seed=n % 7)} {generate_text(n % 40, seed=100 + n)}"
        for n in range(60)
    ]
    texts += ["", generate_text(50, seed=999)]
    keyed_docs = create_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id + 1 AS key", "binary(text) AS text"
    )
    result = count_shared_shingles(keyed_docs.repartition(5), words=5).filter(
        "key <> 0"
    )
    doc_freq = Counter(shingle for text in texts for shingle in shingles(text))
    shared_counts = [
        sum(doc_freq[shingle] > 1 for shingle in shingles(text)) for text in texts
    ]
    assert to_multiset(result) == to_multiset(
        (key, count) for key, count in enumerate(shared_counts, 1) if count
    )


def generate_near_duplicate_texts(width: int) -> list[str]:
    rng = Random(width)
    words = generate_text(400).split()
    lines = [generate_text(12, seed=200 + n) for n in range(9)]
    texts = [
        # A chain of overlapping texts, a cluster near the threshold, and texts with shared lines.
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 8)],
        *[
            apply_random_edits(
                generate_text(90, seed=1), rng.randint(1, 25 // width), rng
            )
            for _ in range(90)
        ],
        *["\n".join(rng.sample(lines, rng.randint(2, 7))) for _ in range(120)],
        # Boundary cases: pairs that share 80 and 79 of 100 shingles at width 5.
        *[
            " ".join(generate_text(104, seed).split()[:n])
            for seed, n in [(2, 104), (2, 84), (3, 104), (3, 83)]
        ],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_clusters_match_brute_force_with_small_blocks(spark, width, percent):
    texts = generate_near_duplicate_texts(width)
    result = find_near_copies(
        create_documents_df(spark, enumerate(texts)).repartition(3), width, percent, 8
    )
    expected = brute_force_clusters(texts, width, percent)
    assert to_multiset(result.drop("text_sha256")) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_link_counts_and_scores_match_brute_force(spark, width, percent):
    texts = generate_near_duplicate_texts(width)
    texts += texts[:40]
    shingle_sets = [shingles(text, width) for text in texts]
    expected = []
    for i, a in enumerate(shingle_sets):
        neighbours = [
            (j, len(a & b) / len(a | b))
            for j, b in enumerate(shingle_sets)
            if i != j and 100 * len(a & b) >= percent * len(a | b)
        ]
        inexact_neighbours = [neighbour for neighbour in neighbours if neighbour[1] < 1]
        closest = max(
            inexact_neighbours, key=lambda neighbour: neighbour[1], default=(None, None)
        )
        expected.append((i, len(a), len(neighbours), *closest))
    result = count_links(
        create_documents_df(spark, enumerate(texts)).repartition(3), width, percent, 8
    )
    assert to_multiset(result) == to_multiset(expected)


def test_count_links_handles_edge_case_rows(spark):
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, (None, LONG_TEXT[9000:])])
    assert to_multiset(
        count_links(docs).select("doc_id", "n_links", "closest_id")
    ) == to_multiset(
        [
            *[(doc_id, 0, None) for doc_id in (1, 2, 3, 4, None, -5)],
            *[(doc_id, 2, None) for doc_id in (4, 4, None)],
            *[(2**62, 1, None), (None, 1, 2**62)],
        ]
    )


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    def multiply_spy(members, *args):
        block_pair_sizes.extend(
            members.groupBy("low", "high").count().toArrow()["count"].to_pylist()
        )
        return original_multiply(members, *args)

    original_multiply = jaccard._multiply
    block_pair_sizes = []
    rng = Random(0)
    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    texts = [apply_random_edits(generate_text(150), 1, rng) for _ in range(1000)]
    texts += [
        f"{generate_text(60)} {generate_text(60, seed=n)}" for n in range(1, 2001)
    ]
    result = find_near_copies(
        create_documents_df(spark, enumerate(texts)), block_rows=50
    )
    expected = [(n, 0 if n < 1000 else n) for n in range(3000)]
    assert to_multiset(result.select("doc_id", "component_id")) == to_multiset(expected)
    assert sum(block_pair_sizes) < 1100 and max(block_pair_sizes) < 100


def test_near_dedup_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (6, ""), (7, "ONE\n"), (8, LONG_TEXT[9000:])]
    )
    dropped = {(None, "one"), (7, "ONE\n"), (2**62, LONG_TEXT)}
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated) == to_multiset(
        row for row in to_multiset(docs) if row[:2] not in dropped
    )


@pytest.mark.parametrize("operator", [find_near_copies, count_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()


def test_sample_results_match_sql_definition(spark, medium_dir):
    expected = run_definition_on_documents("near_copy_components", medium_dir)
    assert to_multiset(near_copy_components(spark, medium_dir)) == to_multiset(expected)
