"""Derive labels from analyst reviews and evaluate the fraud rules against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.operators.rules import ALL_RULES, any_violation_sql
from cardwarden.plans.star import open_star
from cardwarden.schemas import FRAUD_REVIEWS
from cardwarden.sources.feeds import Feeds


def final_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Label each ``trans_id`` from its latest resolved review, breaking ties in favour of fraud."""
    resolved_df = reviews_df.filter("transaction_id IS NOT NULL AND is_fraud IN (0, 1)")
    return resolved_df.groupBy(expr("transaction_id AS trans_id")).agg(
        expr("max(struct(reviewed_on, is_fraud)).is_fraud AS label")
    )


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per rule and for all rules combined, as a model baseline."""
    flags_by_id_df = (
        open_star(spark, data_dir)
        .flagged(ALL_RULES)
        .filter("trans_id IS NOT NULL")
        .groupBy("trans_id")
        .agg(*[expr(f"max({rule.flag} IS TRUE) AS {rule.flag}") for rule in ALL_RULES])
    )
    labels_df = final_verdicts(Feeds(spark, data_dir).read(FRAUD_REVIEWS))
    conditions = {rule.event_type: rule.flag for rule in ALL_RULES} | {
        "all": any_violation_sql(ALL_RULES)
    }
    metric_exprs = [
        f"""struct('{event_type}' AS event_type,
            count_if({flag}) AS flagged,
            count_if({flag} AND label = 1) AS true_hits,
            count_if({flag} AND label = 0) AS false_hits,
            count_if(NOT {flag} AND label = 1) AS missed)"""
        for event_type, flag in conditions.items()
    ]
    labelled_df = flags_by_id_df.join(labels_df, "trans_id", "left")
    totals_df = labelled_df.selectExpr(f"array({', '.join(metric_exprs)}) AS rules")
    return totals_df.selectExpr("inline(rules)").selectExpr(
        "*",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, true_hits + missed) AS hit_recall",
    )
