"""Card activity reports: rolling velocity features and amount-probing chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import IS_REJECT, IS_SUCCESS
from cardwarden.functions.times import DAY, seconds_between
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.rules import (
    CITY_LIMIT_SECONDS,
    OPERATION_ORDER,
    PROBING_LIMIT_SECONDS,
)
from cardwarden.operators.sequences import (
    Neighbour,
    backward_fill,
    neighbours_by_slot,
    rolling_sum_sql,
    with_overlapping_slots,
    with_neighbours,
)
from cardwarden.operators.skew import HotKeys
from cardwarden.plans.star import open_star
from cardwarden.storage.scratch import materialize

MIN_CHAIN_LENGTH = 4
VELOCITY_BASE_COLUMNS = ("trans_id", "card_num", "trans_date", "amt")


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operation's card activity over trailing 1-hour and 20-minute windows."""
    star = open_star(spark, data_dir)
    return add_velocity_features(star.operations(), star.hot())


def probing_chain_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start time, attempt count and amounts of each full amount-probing chain."""
    star = open_star(spark, data_dir)
    return find_probing_chains(star.operations(), star.hot())


def add_velocity_features(operations: DataFrame, hot: HotKeys) -> DataFrame:
    """Add rolling per-card metrics to each operation, dropping rows with a null card number.

    The rolling windows include all of the card's operations in the same second as the current row.
    """
    metric_inputs = operations.filter("card_num IS NOT NULL").selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        "1 AS operations",
        f"IF({IS_SUCCESS}, amt, 0.00) AS success_amt",
        f"IF({IS_REJECT}, 1, 0) AS rejects",
    )
    return hot.apart(
        metric_inputs,
        "card_num",
        _compute_velocity_by_card,
        _compute_velocity_by_second,
    )


def find_probing_chains(
    operations: DataFrame, hot: HotKeys, limit_seconds: int = PROBING_LIMIT_SECONDS
) -> DataFrame:
    """Find chains of rejects with decreasing amounts that end in a success within the time limit.

    A reject continues a chain if the next amount is lower; any other operation ends the chain.
    Rows that belong to no chain are filtered out before the final operation is backward-filled.
    """
    attempts = operations.filter("card_num IS NOT NULL").selectExpr(
        "*", "struct(amt, oper_result) AS attempt"
    )
    neighbours = {"before": Neighbour("attempt", -1), "after": Neighbour("attempt", 1)}
    chain_end_sql = (
        f"IF(continues, NULL, struct({', '.join(OPERATION_ORDER)})) AS final"
    )
    candidates = (
        with_neighbours(attempts, "card_num", OPERATION_ORDER, neighbours, hot)
        .selectExpr("*", f"({IS_REJECT} AND after.amt < amt) IS TRUE AS continues")
        .filter(f"continues OR (before.{IS_REJECT} AND amt < before.amt)")
        .selectExpr("card_num", *OPERATION_ORDER, chain_end_sql)
    )
    if hot.any_in("card_num"):
        candidates = materialize(candidates)
    chain_members = (
        backward_fill(candidates, "card_num", OPERATION_ORDER, "final", hot)
        .filter(f"final.{IS_SUCCESS}")
        .filter(
            f"{seconds_between('trans_date', 'final.trans_date')} <= {limit_seconds}"
        )
    )
    chains = chain_members.groupBy("card_num", "final").agg(
        expr("min(trans_date) AS started_at"),
        expr("max(amt) AS first_amt"),
        expr("count(*) AS attempts"),
    )
    return chains.filter(f"attempts >= {MIN_CHAIN_LENGTH}").selectExpr(
        "card_num",
        "final.trans_id",
        "final.trans_date AS event_dt",
        "final.amt",
        "started_at",
        "first_amt",
        "attempts",
    )


def _compute_velocity_by_card(counted: DataFrame) -> DataFrame:
    preceding_window = """PARTITION BY card_num ORDER BY second
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return counted.selectExpr("*", "unix_timestamp(trans_date) AS second").selectExpr(
        *VELOCITY_BASE_COLUMNS,
        *_build_rolling_metric_exprs(["card_num"]),
        f"second - max(second) OVER ({preceding_window}) AS idle_seconds",
    )


def _compute_velocity_by_second(counted: DataFrame) -> DataFrame:
    """Compute velocity features for skewed cards.

    Pre-aggregating by second and partitioning by day caps each window partition at about one row
    per second of the day.
    """
    card_time_keys = ["card_num", "trans_date"]
    sum_aggs = [
        expr(f"sum({name}) AS {name}")
        for name in ("operations", "success_amt", "rejects")
    ]
    neighbours = {"previous_time": Neighbour("trans_date", -1)}
    per_second = neighbours_by_slot(
        counted.groupBy(*card_time_keys).agg(*sum_aggs),
        "card_num",
        ["trans_date"],
        neighbours,
        slot_seconds=DAY,
    )
    metrics = with_overlapping_slots(
        per_second, "trans_date", CITY_LIMIT_SECONDS, slot_seconds=DAY
    ).selectExpr(
        *card_time_keys,
        "is_copy",
        *_build_rolling_metric_exprs(["card_num", "slot"]),
        f"{seconds_between('previous_time', 'trans_date')} AS idle_seconds",
    )
    deduplicated = metrics.filter("NOT is_copy").drop("is_copy")
    return lookup_join(
        counted.select(*VELOCITY_BASE_COLUMNS), deduplicated, card_time_keys
    )


def _build_rolling_metric_exprs(partition_keys: list[str]) -> list[str]:
    success_amount_sql = rolling_sum_sql(
        "success_amt", partition_keys, CITY_LIMIT_SECONDS
    )
    return [
        f"{rolling_sum_sql('operations', partition_keys, CITY_LIMIT_SECONDS)} AS ops_1h",
        f"CAST({success_amount_sql} AS decimal(20,2)) AS success_amt_1h",
        f"{rolling_sum_sql('rejects', partition_keys, PROBING_LIMIT_SECONDS)} AS rejects_20m",
    ]
