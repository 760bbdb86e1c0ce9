"""Fraud ring analysis on graphs linking clients by shared identifiers and cards by terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.analytics.activity import find_probing_chains
from cardwarden.functions.measures import operations
from cardwarden.operators.graphs import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.rules import CITY_RULE, PROBING_RULE, any_violation_sql
from cardwarden.operators.staging import valid_blacklist_entries
from cardwarden.plans.star import open_star
from cardwarden.schemas import BLACKLIST_FEED, CLIENT_SNAPSHOTS
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.scratch import materialize

# Placeholder value entered for clients with no phone number.
PLACEHOLDER_PHONE = "+7 000 000-00-00"

RISK_DAMPING = 0.85
RISK_ITERATIONS = 10

# A node ID is a one-letter type prefix plus the value, so IDs never collide across node types.
CLIENT = "i"
PASSPORT = "p"
PHONE = "f"
CARD = "c"
TERMINAL = "t"


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by shared passports or phones."""
    edges = build_shared_identifier_edges(Feeds(spark, data_dir).read(CLIENT_SNAPSHOTS))
    members = materialize(
        connected_components(edges)
        .filter(_is_node_kind_expr(CLIENT))
        .selectExpr(f"{_node_value_expr('node')} AS client_id", "component")
    )
    rings = members.groupBy("component").agg(
        expr("min(client_id) AS ring_id"), expr("count(*) AS ring_size")
    )
    return lookup_join(members, rings, "component").drop("component")


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's hops to the nearest blacklisted client via shared passports or phones."""
    feeds = Feeds(spark, data_dir)
    clients = feeds.read(CLIENT_SNAPSHOTS).filter("client_id IS NOT NULL")
    blacklist = valid_blacklist_entries(feeds.read(BLACKLIST_FEED))
    blacklisted_clients = clients.join(blacklist, "passport_num", "left_semi")
    sources = blacklisted_clients.selectExpr(
        f"{_node_id_expr(CLIENT, 'client_id')} AS node"
    )
    distances = find_nearest_sources(
        build_shared_identifier_edges(clients), sources
    ).filter(_is_node_kind_expr(CLIENT))
    # Each hop spans two edges: client -> shared identifier -> client.
    return distances.selectExpr(
        f"{_node_value_expr('node')} AS client_id",
        "int(steps div 2) AS hops",
        f"{_node_value_expr('source')} AS nearest_listed",
    )


def fraud_card_terminal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards and terminals linked by city or probing findings."""
    rules = [CITY_RULE, PROBING_RULE]
    flagged = open_star(spark, data_dir).flagged(rules)
    edges = materialize(
        flagged.filter(f"terminal IS NOT NULL AND {any_violation_sql(rules)}")
        .selectExpr(
            f"{_node_id_expr(CARD, 'card_num')} AS a",
            f"{_node_id_expr(TERMINAL, 'terminal')} AS b",
        )
        .groupBy("a", "b")
        .agg(operations())
    )
    card_totals = edges.groupBy(expr("a AS node")).agg(
        expr("sum(operations) AS on_card")
    )
    nodes = materialize(
        connected_components(edges)
        .join(card_totals, "node", "left")
        .selectExpr(
            f"IF({_is_node_kind_expr(CARD)}, 'card', 'terminal') AS node_type",
            f"{_node_value_expr('node')} AS node_id",
            "component",
            "on_card",
        )
    )
    component_stats = nodes.groupBy("component").agg(
        expr("min(node_id) FILTER (WHERE node_type = 'card') AS group_id"),
        expr("count_if(node_type = 'card') AS cards"),
        expr("count_if(node_type = 'terminal') AS terminals"),
        expr("sum(on_card) AS operations"),
    )
    return lookup_join(nodes, component_stats, "component").drop("component", "on_card")


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cards and terminals by personalized PageRank seeded from cards with probing chains."""
    star = open_star(spark, data_dir)
    edges = (
        star.operations().selectExpr("card_num AS card", "terminal").dropna().distinct()
    )
    seeds = (
        find_probing_chains(star.operations(), star.hot()).select("card_num").distinct()
    )
    scores = personalized_pagerank(
        edges, seeds, ("card", "terminal"), RISK_DAMPING, RISK_ITERATIONS
    )
    return scores.toDF("node_type", "node_id", "score")


def build_shared_identifier_edges(client_snapshots: DataFrame) -> DataFrame:
    """Build edges from each client to every passport or phone that another client has also used.

    Using identifiers as nodes keeps the edge count linear even when thousands of clients share one.
    """
    passport_node = (
        f"IF(passport_num <> '', {_node_id_expr(PASSPORT, 'passport_num')}, NULL)"
    )
    phone_node = f"IF(phone NOT IN ('', '{PLACEHOLDER_PHONE}'), {_node_id_expr(PHONE, 'phone')}, NULL)"
    edges = (
        client_snapshots.selectExpr(
            f"{_node_id_expr(CLIENT, 'client_id')} AS a",
            f"explode(array({passport_node}, {phone_node})) AS b",
        )
        .dropna()
        .distinct()
    )
    shared_identifiers = edges.groupBy("b").count().filter("count > 1")
    return lookup_join(edges, shared_identifiers, "b", "left_semi")


def _node_id_expr(kind: str, column: str) -> str:
    return f"concat('{kind}', {column})"


def _is_node_kind_expr(kind: str) -> str:
    return f"startswith(node, '{kind}')"


def _node_value_expr(column: str) -> str:
    return f"substr({column}, 2)"
