"""Reports on card and client movement between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import operations
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.medians import twice_median
from cardwarden.operators.rules import (
    CITY_LIMIT_SECONDS,
    CITY_LOOKBACK,
    OPERATION_ORDER,
    with_card_context,
)
from cardwarden.operators.witnesses import filter_witness_candidates, count_witnesses
from cardwarden.plans.star import open_star
from cardwarden.storage.scratch import materialize

HAS_CARD_AND_CITY = "card_num IS NOT NULL AND terminal_city IS NOT NULL"


def multi_city_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards used in more than one city, with where and when each was first seen."""
    located = open_star(spark, data_dir).located().filter(HAS_CARD_AND_CITY)
    visits = located.groupBy("card_num", "terminal_city").agg(
        operations(), expr(f"min(struct({', '.join(OPERATION_ORDER)})) AS arrival")
    )
    ranked = visits.selectExpr(
        "*", "row_number() OVER (PARTITION BY card_num ORDER BY arrival) AS visit"
    )
    card_stats = ranked.groupBy("card_num").agg(
        expr("count(*) AS cities"),
        expr("sum(operations) AS operations"),
        expr("min(terminal_city) FILTER (WHERE visit = 1) AS first_city"),
        expr("min(arrival.trans_date) AS first_time"),
        expr("min(arrival.trans_date) FILTER (WHERE visit = 2) AS first_other_time"),
    )
    return card_stats.filter("cities > 1")


def city_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card transition counts and time gaps for each pair of cities.

    Many fast transitions suggest that two cities are close together and cause false positives.
    """
    star = open_star(spark, data_dir)
    route_keys = ["from_city", "to_city"]
    transitions = materialize(
        with_card_context(
            star.located().filter(HAS_CARD_AND_CITY), CITY_LOOKBACK, star.hot()
        )
        .filter("move_seconds IS NOT NULL")
        .withColumnsRenamed({"previous_city": "from_city", "terminal_city": "to_city"})
        .select(*route_keys, "card_num", "move_seconds")
    )
    totals = transitions.groupBy(*route_keys).agg(
        expr("count(*) AS moves"),
        expr(f"count_if(move_seconds <= {CITY_LIMIT_SECONDS}) AS fast_moves"),
        expr("count(DISTINCT card_num) AS cards"),
        expr("min(move_seconds) AS min_gap"),
    )
    gap_histogram = transitions.groupBy(*route_keys, "move_seconds").count()
    doubled_medians = twice_median(gap_histogram, route_keys, "move_seconds", "middle")
    return totals.join(
        doubled_medians.selectExpr(*route_keys, "middle / 2 AS median_gap"), route_keys
    )


def client_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations within an hour after another of the client's cards was used in another city."""
    enriched = open_star(spark, data_dir).enriched()
    events = enriched.filter(
        "client_id IS NOT NULL AND terminal_city IS NOT NULL"
    ).selectExpr(
        "client_id", "card_num", "trans_id", "trans_date AS event_dt", "terminal_city"
    )
    candidates = materialize(
        filter_witness_candidates(materialize(events, packed=True), CITY_LIMIT_SECONDS)
    )
    event_keys = ["client_id", "card_num", "event_dt", "terminal_city"]
    witness_counts = count_witnesses(
        candidates.groupBy(*event_keys).count(), CITY_LIMIT_SECONDS
    )
    conflicts = lookup_join(candidates, witness_counts, event_keys, "inner")
    return conflicts.select(*candidates.columns, "witnesses", "gap_seconds")
