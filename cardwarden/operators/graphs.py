"""Graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after executor loss to one step. A node's neighbours are only combined through partial aggregations
or skew-split joins.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardwarden.operators.joins import lookup_join, union_all
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize

# With a fixed node ordering, any star graph contracts within two passes.
PASSES_PER_ORDER = 2


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-ranked member of its neighbourhood. Each pass removes a constant fraction of the nodes,
    so the pass count is logarithmic even for long chains, and each pass is cheaper than the last.
    The first passes rank by node id, which immediately contracts stars centred on their lowest node.
    """
    arcs = materialize(symmetrize_edges(edges))
    merges = []
    for step in count():
        seed = step // PASSES_PER_ORDER
        rank_a, rank_b = (
            f"xxhash64({seed}, {endpoint})" if seed else endpoint for endpoint in "ab"
        )
        representative_sql = f"IF({rank_a} <= min({rank_b}), a, min_by(b, {rank_b}))"
        merge = arcs.groupBy("a").agg(expr(representative_sql))
        merges.append(materialize(merge.toDF("node", "component")))
        contracted = (
            arcs.join(merges[-1].toDF("a", "merged_a"), "a")
            .join(merges[-1].toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )
        arcs = materialize(contracted.filter("a <> b").distinct())
        if arcs.isEmpty():
            break
    return reduce(_relabel, reversed(merges))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``steps`` for each reachable node.

    Ties go to the smallest source, and each source is its own nearest source. Labels propagate to
    neighbours in each pass until none improves. Along chains, pointer jumping doubles the jump
    length in every pass, so the number of passes is logarithmic in the chain length.

    The passes use sort-merge joins. Their tables grow with the graph but compress into small files,
    which Spark would otherwise collect and broadcast again in every pass.
    """
    arcs = materialize(symmetrize_edges(edges).filter("a <> b").distinct())
    max_path_length = arcs.count()
    jumps = materialize(_chain_arcs(arcs))
    initial_label_sql = "struct(0L AS steps, node AS source) AS label"
    labels = materialize(
        sources.selectExpr("node", initial_label_sql, "true AS improved").distinct()
    )
    while not labels.filter("improved").isEmpty():
        weighted_arcs = arcs.selectExpr("*", "1L AS length").unionByName(
            jumps.select("a", "b", "length")
        )
        updates = [
            _relaxed(labels, weighted_arcs),
            _doubled(jumps).filter(col("length") <= max_path_length),
        ]
        labels, jumps = run_concurrently(
            arcs.sparkSession, [partial(materialize, df) for df in updates]
        )
    return labels.select("node", "label.*")


def personalized_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    sides: tuple[str, str],
    damping: float,
    steps: int,
) -> DataFrame:
    """Run personalised PageRank on distinct bipartite ``edges`` between the ``sides`` columns.

    ``seeds`` holds distinct nodes of the first side; those with an edge share an initial score of
    1. Returns every node with its ``side`` and its ``score`` after ``steps`` synchronous updates.

    The score is a weighted sum of the per-step distributions of a random walk from the seeds. The
    walk alternates between the sides, so each step joins the edges in one direction only.
    """
    edges = materialize(edges.select(*sides))
    endpoints_sql = ", ".join(f"'{side}', {side}" for side in sides)
    nodes = edges.selectExpr(f"stack(2, {endpoints_sql}) AS (side, node)").groupBy(
        "side", "node"
    )
    degrees = materialize(nodes.agg(expr("count(*) AS degree")))
    degrees_by_side = {side: degrees.filter(f"side = '{side}'") for side in sides}

    seed_nodes = degrees_by_side[sides[0]].join(seeds.toDF("node"), "node")
    distribution = materialize(seed_nodes.selectExpr("*", "1D AS mass"))
    seed_count = max(distribution.count(), 1)
    contributions = [degrees.selectExpr("side", "node", "0D AS score")]
    for step in range(steps + 1):
        weight = damping**step * (1 if step == steps else 1 - damping) / seed_count
        contributions.append(
            distribution.select("side", "node", (col("mass") * weight).alias("score"))
        )
        if step < steps:
            src_side = sides[step % 2]
            dst_side = sides[1 - step % 2]
            outflow = distribution.selectExpr(
                f"node AS {src_side}", "mass / degree AS mass"
            )
            inflow = edges.join(outflow, src_side).groupBy(col(dst_side).alias("node"))
            incoming_mass = inflow.agg(expr("sum(mass) AS mass"))
            distribution = materialize(
                incoming_mass.join(degrees_by_side[dst_side], "node")
            )
    return (
        union_all(contributions)
        .groupBy("side", "node")
        .agg(expr("sum(score) AS score"))
    )


def _relabel(later: DataFrame, merge: DataFrame) -> DataFrame:
    """Map one pass's component labels to the final labels assigned by later passes."""
    joined = lookup_join(merge, later.toDF("component", "final"), "component")
    return joined.selectExpr("node", "coalesce(final, component) AS component")


def _chain_arcs(arcs: DataFrame) -> DataFrame:
    """Return arcs into nodes with exactly one other neighbour (``onward``), ignoring leaf nodes."""
    internal_nodes = arcs.groupBy("a").count().filter("count > 1")
    internal_arcs = lookup_join(arcs, internal_nodes, "a", "left_semi")
    neighbours = internal_arcs.groupBy("b").agg(
        expr("count(*) AS degree"), expr("array(min(a), max(a)) AS ends")
    )
    return neighbours.filter("degree = 2").selectExpr(
        "stack(2, ends[0], ends[1], ends[1], ends[0]) AS (a, onward)",
        "b AS via",
        "b",
        "1L AS length",
    )


def _doubled(jumps: DataFrame) -> DataFrame:
    """Extend each jump from ``a`` to ``b`` by the jump that leaves ``b`` in the same direction.

    If there is no such jump, the next node ends the chain and becomes the jump's final target.
    """
    next_jumps = jumps.selectExpr(
        "a AS b", "via AS onward", "struct(b, onward, length) AS next"
    )
    return lookup_join(jumps, next_jumps.hint("merge"), ["b", "onward"]).selectExpr(
        "a",
        "via",
        "coalesce(next.b, onward, b) AS b",
        "next.onward AS onward",
        "length + IF(onward IS NULL, 0, coalesce(next.length, 1)) AS length",
    )


def _relaxed(labels: DataFrame, moves: DataFrame) -> DataFrame:
    """Relax the edges in ``moves``, keeping the minimum of each node's old and candidate labels."""
    src_labels = labels.selectExpr("node AS a", "label").hint("merge")
    candidate_labels = lookup_join(moves, src_labels, "a", "inner").selectExpr(
        "b AS node", "struct(label.steps + length AS steps, label.source) AS label"
    )
    current_labels = labels.selectExpr("node", "label", "label AS before")
    return (
        current_labels.unionByName(candidate_labels, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("min(label) AS label"),
            expr("NOT (min(label) <=> min(before)) AS improved"),
        )
    )
