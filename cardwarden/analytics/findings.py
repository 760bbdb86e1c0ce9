"""Aggregate reports on fraud rule findings and overall transaction volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from cardwarden.functions.measures import (
    sum_amount,
    operations,
    count_rejects,
    sum_success_amount,
)
from cardwarden.functions.times import HOUR, time_bucket
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.rules import (
    ALL_RULES,
    CITY_RULE,
    PROBING_RULE,
    any_violation_sql,
    violated_rules_sql,
    city_rule,
    probing_rule,
)
from cardwarden.operators.sequences import with_episode
from cardwarden.plans.star import open_star
from cardwarden.storage.scratch import materialize

SWEEP_LIMITS_SECONDS = (300, 600, 1200, 1800, 3600, 7200, 86400)
CASE_GAP_SECONDS = HOUR
TERMINALS_PER_CITY = 5


def rule_threshold_sweep(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = SWEEP_LIMITS_SECONDS
) -> DataFrame:
    """Compare city and probing rule findings across several time limits in a single pass."""
    variants = {
        f"struct('{rule.event_type}' AS event_type, {limit} AS limit_seconds)": rule.condition
        for limit in limits
        for rule in (city_rule(limit), probing_rule(limit))
    }
    violations_sql = ", ".join(
        f"IF({condition}, {variant}, NULL)" for variant, condition in variants.items()
    )
    findings = (
        open_star(spark, data_dir)
        .flagged([CITY_RULE, PROBING_RULE])
        .filter(f"least(move_seconds, probing_seconds) <= {max(limits)}")
        .selectExpr(
            f"inline(array_compact(array({violations_sql})))",
            "card_num",
            "amt",
            "oper_result",
        )
    )
    all_variants = spark.sql(f"SELECT inline(array({', '.join(variants)}))")
    per_card = (
        findings.unionByName(all_variants, allowMissingColumns=True)
        .groupBy("event_type", "limit_seconds", "card_num")
        .agg(expr("count(card_num) AS findings"), sum_success_amount())
    )
    return per_card.groupBy("event_type", "limit_seconds").agg(
        expr("sum(findings) AS findings"),
        expr("count(card_num) AS cards"),
        sum_amount("success_amt").alias("success_amt"),
    )


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged operations, cards, clients and amounts by day, per rule and overall."""
    is_flagged = any_violation_sql(ALL_RULES)
    pre_aggregated = (
        open_star(spark, data_dir)
        .flagged(ALL_RULES)
        .groupBy(
            expr("to_date(trans_date) AS event_day"),
            expr(f"IF({is_flagged}, card_num, NULL) AS card_num"),
            expr(f"IF({is_flagged}, client_id, NULL) AS client_id"),
            *[rule.flag for rule in ALL_RULES],
        )
        .agg(operations(), sum_success_amount())
    )
    # A null event type represents the daily total of all operations, flagged or not.
    total_labels_sql = f"IF({is_flagged}, array('all', NULL), array(NULL))"
    event_types_sql = f"concat({violated_rules_sql(ALL_RULES)}, {total_labels_sql})"
    totals = (
        pre_aggregated.selectExpr("*", f"explode({event_types_sql}) AS event_type")
        .groupBy("event_day", "event_type")
        .agg(
            expr("sum(operations) AS operations"),
            expr("count(DISTINCT card_num) AS cards"),
            expr("count(DISTINCT client_id) AS clients"),
            sum_amount("success_amt").alias("success_amt"),
        )
    )
    share_sql = (
        "operations / max(operations) OVER (PARTITION BY event_day) AS flagged_share"
    )
    return totals.selectExpr("*", share_sql).filter("event_type IS NOT NULL")


def client_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's flagged operations into cases using a 1-hour inactivity gap."""
    flag_aggs = [expr(f"max({rule.flag}) AS {rule.flag}") for rule in ALL_RULES]
    period_aggs = [
        expr("min(opened_at) AS opened_at"),
        expr("max(closed_at) AS closed_at"),
    ]
    flagged = open_star(spark, data_dir).flagged(ALL_RULES)
    bucket = expr(f"{time_bucket('trans_date', CASE_GAP_SECONDS)} AS slot")
    card_buckets = materialize(
        flagged.filter(f"client_id IS NOT NULL AND {any_violation_sql(ALL_RULES)}")
        .selectExpr("*", "trans_date AS opened_at", "trans_date AS closed_at")
        .groupBy("client_id", "card_num", bucket)
        .agg(*period_aggs, *flag_aggs, operations(), sum_success_amount())
    )
    client_buckets = card_buckets.groupBy("client_id", "slot").agg(*period_aggs)
    episodes = with_episode(
        client_buckets, ["client_id"], "opened_at", "closed_at", CASE_GAP_SECONDS
    )
    cases = (
        lookup_join(
            card_buckets,
            episodes.select("client_id", "slot", "episode"),
            ["client_id", "slot"],
        )
        .groupBy("client_id", "episode")
        .agg(
            *period_aggs,
            *flag_aggs,
            expr("sum(operations) AS operations"),
            expr("count(DISTINCT card_num) AS cards"),
            sum_amount("success_amt").alias("success_amt"),
        )
    )
    return cases.selectExpr(
        "client_id",
        "opened_at",
        "closed_at",
        "operations",
        "cards",
        f"array_join({violated_rules_sql(ALL_RULES)}, ',') AS event_types",
        "success_amt",
    )


def top_fraud_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five terminals per city by distinct cards with city or probing findings."""
    rules = [CITY_RULE, PROBING_RULE]
    terminal_stats = (
        open_star(spark, data_dir)
        .flagged(rules)
        .filter("terminal_city IS NOT NULL")
        .groupBy("terminal_city", "terminal")
        .agg(
            operations(),
            expr(f"count_if({any_violation_sql(rules)}) AS flagged"),
            expr(
                f"count(DISTINCT IF({any_violation_sql(rules)}, card_num, NULL)) AS flagged_cards"
            ),
        )
    )
    ranked = terminal_stats.filter("flagged > 0").selectExpr(
        "terminal_city",
        """row_number() OVER (PARTITION BY terminal_city
            ORDER BY flagged_cards DESC, flagged DESC, terminal) AS city_rank""",
        "terminal",
        "operations",
        "flagged",
        "flagged_cards",
    )
    # Spark also applies the row_number limit before the shuffle, so large cities stay cheap.
    return ranked.filter(f"city_rank <= {TERMINALS_PER_CITY}")


def turnover_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report operations, rejects and turnover by day, city and terminal type, with subtotals.

    ``detail`` is the number of grouping columns, which distinguishes a subtotal from a null city.
    """
    rollup_columns = ["event_day", "terminal_city", "terminal_type"]
    located = (
        open_star(spark, data_dir)
        .located()
        .withColumn("event_day", to_date("trans_date"))
    )
    totals = located.rollup(*rollup_columns).agg(
        expr(f"{len(rollup_columns)} - bit_count(grouping_id()) AS detail"),
        operations(),
        count_rejects(),
        expr("count(DISTINCT card_num) AS cards"),
        sum_success_amount(),
    )
    return totals.filter("operations > 0").select(
        "detail", *rollup_columns, "operations", "rejects", "cards", "success_amt"
    )
