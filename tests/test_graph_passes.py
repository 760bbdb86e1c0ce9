"""Tests that graph search iterations keep their data on the executors, without broadcasts."""

from __future__ import annotations

from cardwarden.operators import graphs
from tests.support import to_multiset, create_df
from tests.test_scaling import get_query_plan


def test_iterations_do_not_broadcast_labels_or_jumps(spark, monkeypatch):
    materialized_dfs = []
    materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    edges_df = create_df(spark, "a bigint, b bigint", [(n, n + 1) for n in range(5)])
    nearest_df = graphs.find_nearest_sources(
        edges_df, create_df(spark, "node bigint", [(0,)])
    )
    assert to_multiset(nearest_df) == to_multiset([(n, n, 0) for n in range(6)])
    _arcs, _jumps, _labels, *iteration_dfs = materialized_dfs
    assert iteration_dfs
    assert not [df for df in iteration_dfs if "Broadcast" in get_query_plan(df)]
