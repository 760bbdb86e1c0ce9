"""Label linked nodes with their connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardwarden.operators.graphs import connected_components
from cardwarden.operators.joins import lookup_join


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``component`` to ``nodes`` connected by the materialised ``edges (a, b)``."""
    edges = edges.select("a", "b").filter("a <> b")
    if edges.isEmpty():
        return nodes
    merged = lookup_join(
        nodes, connected_components(edges).toDF("component", "merged"), "component"
    )
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def add_component_min(nodes: DataFrame, column: str) -> DataFrame:
    """Add ``lowest``, the minimum of ``column`` within each node's ``component``."""
    component_mins = nodes.groupBy("component").agg(F.min(column).alias("lowest"))
    return lookup_join(nodes, component_mins, "component", "inner")
