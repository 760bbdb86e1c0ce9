"""Transaction aggregate expressions shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Result codes are matched exactly; any other code is neither a success nor a rejection.
IS_SUCCESS = "oper_result = 'SUCCESS'"
IS_REJECT = "oper_result = 'REJECT'"


def sum_amount(column: str, condition: str = "true") -> Column:
    """Return the exact signed sum over rows matching ``condition``, or 0 if none match."""
    return expr(
        f"CAST(coalesce(sum(IF({condition}, {column}, NULL)), 0) AS decimal(20,2))"
    )


def operations() -> Column:
    return expr("count(*) AS operations")


def count_rejects() -> Column:
    return expr(f"count_if({IS_REJECT}) AS rejects")


def sum_success_amount() -> Column:
    return sum_amount("amt", IS_SUCCESS).alias("success_amt")
