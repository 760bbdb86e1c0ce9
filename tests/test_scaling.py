"""Test the physical plan properties that jobs need to scale to large and skewed data."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from cardwarden.analytics.activity import add_velocity_features
from cardwarden.operators.joins import as_of_join, lookup_join
from cardwarden.operators.rules import (
    ALL_RULES,
    PROBING_LOOKBACK,
    OPERATION_ORDER,
    with_card_context,
)
from cardwarden.operators.sequences import backward_fill
from cardwarden.operators.skew import HOT_KEY_THRESHOLD_SETTING, HotKeys, find_hot_keys
from cardwarden.operators.spans import filter_by_key_hours, active_hours
from cardwarden.operators.witnesses import count_witnesses
from cardwarden.plans.star import open_stored_star
from cardwarden.schemas import OPEN_END, TRANSACTION_FEED
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from tests.support import DAY_1, to_multiset

ROWS, PARTITIONS = 60_000, 16


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session that plans as if all inputs were large: no auto-broadcast or coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    session.conf.set(HOT_KEY_THRESHOLD_SETTING, "1000")
    return session


@pytest.fixture
def operations(cluster) -> DataFrame:
    """Return skewed transactions: a third share one card and another third have a null terminal."""
    return cluster.range(ROWS).selectExpr(
        "string(id) AS trans_id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS trans_date",
        "IF(id % 3 = 0, 'pooled', string(id % 5000)) AS card_num",
        "'PAYMENT' AS oper_type",
        "CAST(id AS decimal(10,2)) AS amt",
        "'REJECT' AS oper_result",
        "IF(id % 3 = 1, NULL, string(id % 500)) AS terminal",
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == ROWS
    return max(partition_sizes.values()) / ROWS


def test_finds_hot_keys_including_null(operations):
    assert find_hot_keys(operations) == HotKeys(
        {"card_num": ["pooled"], "terminal": [None]}
    )


@pytest.mark.parametrize("key", ["card_num", "terminal"])
def test_salting_spreads_hot_join_key_across_partitions(operations, key):
    versions_df = operations.selectExpr(
        key,
        "TIMESTAMP_NTZ '2001-01-01 00:00:00' AS effective_from",
        f"{OPEN_END} AS effective_to",
    ).distinct()
    versions_df = versions_df.selectExpr("*", "effective_from AS since")
    assert (
        largest_task_share(as_of_join(operations, versions_df, key, HotKeys())) > 0.33
    )
    assert (
        largest_task_share(
            as_of_join(operations, versions_df, key, find_hot_keys(operations))
        )
        < 0.1
    )


def test_windows_spread_hot_card_across_partitions(operations):
    hot_keys = find_hot_keys(operations)
    assert (
        largest_task_share(with_card_context(operations, PROBING_LOOKBACK, hot_keys))
        < 0.1
    )
    assert largest_task_share(add_velocity_features(operations, hot_keys)) < 0.1


def test_hot_card_is_split_even_with_identical_timestamps(operations):
    burst_df = operations.withColumn(
        "trans_date", expr("TIMESTAMP_NTZ '2024-03-01 12:00:00'")
    )
    hot_keys = find_hot_keys(burst_df)
    assert hot_keys.in_bursts
    assert (
        largest_task_share(with_card_context(burst_df, PROBING_LOOKBACK, hot_keys))
        < 0.15
    )


def test_hot_card_stays_split_after_filtering_to_active_hours(operations):
    filtered_df = filter_by_key_hours(
        operations, active_hours(operations, "card_num"), "card_num", "trans_date"
    )
    assert (
        largest_task_share(
            with_card_context(filtered_df, PROBING_LOOKBACK, find_hot_keys(operations))
        )
        < 0.1
    )


def test_hot_key_detection_uses_absolute_row_count(cluster):
    df = cluster.range(3_000_000).selectExpr(
        "IF(id < 2000, 'busy', string(id)) AS card_num",
        "string(id) AS terminal",
        "id AS trans_date",
    )
    assert find_hot_keys(df) == HotKeys({"card_num": ["busy"]})


def test_all_hot_cards_are_split_when_key_limit_is_exceeded(operations):
    three_cards_df = operations.withColumn(
        "card_num", expr("string(int(trans_id) % 3)")
    )
    hot_keys = find_hot_keys(three_cards_df, listed_keys=1)
    assert "card_num" in hot_keys.crowded
    assert (
        largest_task_share(
            with_card_context(three_cards_df, PROBING_LOOKBACK, hot_keys)
        )
        < 0.1
    )


def test_exceeding_hot_key_limit_does_not_change_findings(
    spark, awkward_dir, monkeypatch
):
    star = open_stored_star(spark, awkward_dir)
    expected = to_multiset(star.findings(ALL_RULES))
    monkeypatch.setattr(
        star, "hot", lambda: HotKeys({"card_num": [None]}, crowded=["card_num"])
    )
    assert to_multiset(star.findings(ALL_RULES)) == expected


def test_backward_fill_splits_hot_card_burst(operations):
    burst_df = operations.withColumns(
        {
            "trans_date": expr("TIMESTAMP_NTZ '2024-03-01 12:00:00'"),
            "run_end": expr("IF(int(trans_id) % 7 = 0, trans_id, NULL)"),
        }
    )
    filled_df = backward_fill(
        burst_df, "card_num", OPERATION_ORDER, "run_end", find_hot_keys(burst_df)
    )
    assert largest_task_share(filled_df) < 0.15


def test_count_witnesses_splits_hot_client_within_one_hour(cluster):
    event_counts_df = cluster.range(ROWS).selectExpr(
        "'company' AS client_id",
        "string(id) AS card_num",
        "TIMESTAMP_NTZ '2024-03-01 12:00:00' + make_dt_interval(0, 0, 0, id div 20) AS event_dt",
        "string(id % 7) AS terminal_city",
        "1 AS count",
    )
    assert largest_task_share(count_witnesses(event_counts_df, 3600)) < 0.15


def test_lookup_join_with_aggregate_supports_aqe_skew_handling(cluster, operations):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB"
    )
    cluster.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1KB")
    joined_df = lookup_join(
        operations, operations.groupBy("card_num").count(), "card_num"
    )
    assert len(joined_df.collect()) == ROWS
    assert "skew=true" in get_query_plan(joined_df)


def test_all_rules_share_one_fact_table_scan(cluster, small_dir):
    plan = get_query_plan(open_stored_star(cluster, small_dir).findings(ALL_RULES))
    assert plan.count("FileScan parquet [trans_id") == 1
    assert plan.count("Window [") == 1
    assert plan.count("Exchange hashpartitioning(card_num") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    df = filter_by_feed_dates(
        Feeds(spark, small_dir).read(TRANSACTION_FEED), [DAY_1]
    ).select("amount")
    assert "EqualTo(feed_date,2024-02-28)" in get_query_plan(df)
    assert "ReadSchema: struct<amount:string,feed_date:date>" in get_query_plan(df)
