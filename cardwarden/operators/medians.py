"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BAND_BITS = 16


def twice_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``total`` count and the sum of its two middle values (twice the median).

    ``histogram`` has one row per group and integer ``value_col``, with its ``count``. Keys must be
    non-null. Spark's built-in ``median`` holds all of a group's distinct values in one task's
    memory. This instead uses counts per value band to locate the middle bands and sorts only those.
    """
    keys_sql = ", ".join(keys)
    banded = histogram.selectExpr("*", f"shiftright({value_col}, {BAND_BITS}) AS band")
    band_counts = (
        banded.groupBy(*keys, "band")
        .agg(expr("sum(count) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY band) - size AS below",
            f"sum(size) OVER (PARTITION BY {keys_sql}) AS total",
        )
    )
    lower_rank = "(total + 1) div 2"
    upper_rank = "total div 2 + 1"
    middle_bands = band_counts.filter(
        f"below < {upper_rank} AND below + size >= {lower_rank}"
    )
    ranked = banded.join(middle_bands, [*keys, "band"]).selectExpr(
        "*",
        f"below + sum(count) OVER (PARTITION BY {keys_sql}, band ORDER BY {value_col}) AS rank",
    )
    middle_values = [
        f"min({value_col}) FILTER (WHERE rank >= {rank})"
        for rank in (lower_rank, upper_rank)
    ]
    return ranked.groupBy(*keys, "total").agg(
        expr(" + ".join(middle_values)).alias(output_col)
    )
