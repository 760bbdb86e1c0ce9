from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from cardwarden.operators import graphs
from cardwarden.operators.graphs import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from tests.support import to_multiset, create_df

EDGE_SCHEMA = "a string, b string"


def distances(edges: list[tuple[str, str]], start: str) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for edge in edges:
            for neighbour in set(edge) - set(hops) if node in edge else ():
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [f"n{number}" for number in Random(1).sample(range(1500), 1500)]
    leaves = [f"leaf{number}" for number in range(500)]
    edges = [
        *pairwise(chain),
        *[("hub", leaf) for leaf in leaves] * 2,
        ("loop", "loop"),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, EDGE_SCHEMA, edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(["hub", *leaves]),
        ["loop"],
        sorted(chain),
    ]


def test_nearest_sources_match_bfs_from_each_source(spark):
    rng = Random(2)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(70)]
    edges += [("x", "y"), ("y", "z"), ("unreached", "too")]
    sources = ["n1", "n10", "n2", "n33", "x", "z", "alone"]
    candidates = defaultdict(list)
    for source in sources:
        for node, hops in distances(edges, source).items():
            candidates[node].append((hops, source))
    sources_df = create_df(spark, "node string", [(source,) for source in sources * 2])
    result_df = find_nearest_sources(create_df(spark, EDGE_SCHEMA, edges), sources_df)
    assert to_multiset(result_df) == to_multiset(
        (node, *min(options)) for node, options in candidates.items()
    )


def test_nearest_sources_converge_quickly_on_chain_ring_and_star(spark, monkeypatch):
    relax, calls = graphs._relaxed, []
    monkeypatch.setattr(
        graphs, "_relaxed", lambda *args: calls.append(args) or relax(*args)
    )
    chain = [f"n{number}" for number in Random(1).sample(range(3001), 3001)]
    ring = [f"r{number}" for number in range(200)]
    leaves = [f"leaf{n}" for n in range(2000)]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *[(chain[1500], leaf) for leaf in leaves],
    ]
    endpoints = (chain[0], chain[-1])
    result_df = find_nearest_sources(
        create_df(spark, EDGE_SCHEMA, edges),
        create_df(spark, "node string", zip([*endpoints, "r0"])),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *[
                (node, *min(zip((n, 3000 - n), endpoints)))
                for n, node in enumerate(chain)
            ],
            *[(node, min(n, 200 - n), "r0") for n, node in enumerate(ring)],
            *[(leaf, 1501, min(endpoints)) for leaf in leaves],
        ]
    )
    assert len(calls) <= 14


@pytest.mark.parametrize(
    ("seed", "scores"), [("c1", [0.625, 0.125, 0.25]), ("unlinked", [0.0, 0.0, 0.0])]
)
def test_pagerank_propagates_through_shared_terminal(spark, seed, scores):
    edges_df = create_df(
        spark, "card string, terminal string", [("c1", "c1"), ("c2", "c1")]
    )
    seeds_df = create_df(spark, "card string", [(seed,)])
    result_df = personalized_pagerank(
        edges_df, seeds_df, ("card", "terminal"), damping=0.5, steps=2
    )
    assert to_multiset(result_df) == to_multiset(
        zip(["card", "card", "terminal"], ["c1", "c2", "c1"], scores)
    )
