"""Robust per-card amount outlier detection using the median absolute deviation (MAD)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import IS_SUCCESS
from cardwarden.functions.times import start_of_day
from cardwarden.learning.models import DEFAULT_CUTOFF
from cardwarden.operators.joins import join_operations, lookup_join
from cardwarden.operators.medians import twice_median
from cardwarden.plans.star import open_star
from cardwarden.schemas import Table
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Warehouse

# Medians are multiples of half a cent and MADs of a quarter cent. A scale of 4 stores both
# exactly, so amounts at the threshold are compared without rounding error.
CARD_BASELINES = Table(
    "MDL_CARD_BASELINES",
    ("card_num string", "usual_amt decimal(12,4)", "spread decimal(12,4)"),
)
MIN_BASELINE_OPERATIONS = 5
OUTLIER_MAD_THRESHOLD = 10
MIN_MAD = 1


def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store card baselines from data before ``cutoff`` and return high outliers on or after it."""
    star = open_star(spark, data_dir)
    transactions_df = star.operations().filter("card_num IS NOT NULL AND amt > 0")
    training_df = transactions_df.filter(
        f"trans_date < {start_of_day(cutoff)} AND {IS_SUCCESS}"
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        load.replace(CARD_BASELINES, compute_card_baselines(training_df))
    scoring_df = transactions_df.filter(f"trans_date >= {start_of_day(cutoff)}")
    outliers_df = join_operations(
        scoring_df, load.read(CARD_BASELINES), "card_num", star.hot()
    ).filter(f"amt - usual_amt > {OUTLIER_MAD_THRESHOLD} * greatest(spread, {MIN_MAD})")
    return outliers_df.selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        "double(usual_amt)",
        "double(spread)",
    )


def compute_card_baselines(transactions_df: DataFrame) -> DataFrame:
    """Compute the median amount and MAD for each card with enough transactions."""
    key_columns = ["card_num"]
    amount_counts_df = materialize(
        transactions_df.groupBy(
            *key_columns, expr("bigint(amt * 100) AS cents")
        ).count()
    )
    medians_df = materialize(
        twice_median(amount_counts_df, key_columns, "cents", "usual").filter(
            f"total >= {MIN_BASELINE_OPERATIONS}"
        )
    )
    deviation_counts_df = (
        lookup_join(amount_counts_df, medians_df, key_columns, "inner")
        .groupBy(*key_columns, "usual", expr("abs(2 * cents - usual) AS half_cents"))
        .agg(expr("sum(count) AS count"))
    )
    return twice_median(
        deviation_counts_df, [*key_columns, "usual"], "half_cents", "spread"
    ).selectExpr(
        *key_columns,
        "CAST(usual * 0.005 AS decimal(12,4)) AS usual_amt",
        "CAST(spread * 0.0025 AS decimal(12,4)) AS spread",
    )
