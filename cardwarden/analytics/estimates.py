"""Approximate analytics using mergeable sketches, where exact results need a costly shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    percentile_approx,
    pmod,
    xxhash64,
)

from cardwarden.functions.measures import operations
from cardwarden.operators import bloom
from cardwarden.operators.staging import valid_blacklist_entries
from cardwarden.plans.star import open_star
from cardwarden.schemas import BLACKLIST_FEED, CLIENT_SNAPSHOTS, TRANSACTION_FEED, Table
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse

CITY_DAY_SKETCHES = Table(
    "SKT_CITY_CARDS",
    ("terminal_city string", "event_day date", "operations bigint", "cards binary"),
)
BLACKLIST_FILTER = Table("SKT_BLACKLIST_FILTER", bloom.FILTER_FIELDS)

# 2^14 registers: about 16 KB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Minimum share of a day's rows for a key to be reported. Keys are hash-partitioned across several
# sketches so that no single task merges a whole day. The error stays within about 0.02% of the
# rows: no key above 0.2% is missed, and none below 0.1% is reported.
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTER_SUMMARIES = 16
HEAVY_HITTER_COUNTERS = 1500


def approx_active_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cards per city for each day and over a trailing 3-day window.

    One HyperLogLog sketch is stored per city and day; longer windows merge the daily sketches.
    """
    located = (
        open_star(spark, data_dir)
        .located()
        .dropna(subset=["card_num", "terminal_city"])
    )
    sketches = located.groupBy(
        "terminal_city", expr("to_date(trans_date) AS event_day")
    ).agg(
        operations(),
        hll_sketch_agg(xxhash64("card_num"), SKETCH_PRECISION).alias("cards"),
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        load.replace(CITY_DAY_SKETCHES, sketches)
    window_sketches = load.read(CITY_DAY_SKETCHES).selectExpr(
        "*", "explode(sequence(0, 2)) AS age"
    )
    window_end = expr("date_add(event_day, age) AS event_day")
    estimates = window_sketches.groupBy("terminal_city", window_end).agg(
        expr("sum(operations) FILTER (WHERE age = 0) AS operations"),
        expr("sum(hll_sketch_estimate(cards)) FILTER (WHERE age = 0) AS cards_day"),
        expr("hll_sketch_estimate(hll_union_agg(cards)) AS cards_3d"),
    )
    return estimates.filter("operations IS NOT NULL")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per operation type and result, for alert thresholds."""
    grouped = (
        open_star(spark, data_dir).operations().groupBy("oper_type", "oper_result")
    )
    quantiles = grouped.agg(
        operations(),
        percentile_approx("amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return quantiles.selectExpr(
        "oper_type",
        "oper_result",
        "operations",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cards and terminals in each day's raw feed, shuffling only sketches."""
    raw = (
        Feeds(spark, data_dir)
        .read(TRANSACTION_FEED)
        .withColumnRenamed("card_num", "card")
    )
    keys = raw.unpivot("feed_date", ["card", "terminal"], "key_type", "key").dropna()
    top_k = keys.groupBy(
        "feed_date", "key_type", pmod(F.hash("key"), HEAVY_HITTER_SUMMARIES)
    ).agg(
        expr(
            f"approx_top_k(key, {HEAVY_HITTER_COUNTERS}, {HEAVY_HITTER_COUNTERS}) AS frequent"
        ),
        expr("count(*) AS size"),
    )
    with_daily_totals = top_k.selectExpr(
        "*", "sum(size) OVER (PARTITION BY feed_date, key_type) AS total_rows"
    )
    candidates = with_daily_totals.selectExpr(
        "feed_date",
        "key_type",
        "inline(frequent) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return candidates.filter(f"estimated_rows >= {HEAVY_HITTER_MIN_SHARE} * total_rows")


def approx_blacklist_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Screen all client passports against a stored Bloom filter of the blacklist.

    The filter has no false negatives. It contains no passport numbers, so it can be shared with
    systems that must not see them.
    """
    feeds = Feeds(spark, data_dir)
    blacklist = valid_blacklist_entries(feeds.read(BLACKLIST_FEED)).select(
        "passport_num"
    )
    with Warehouse(spark, warehouse_dir).load() as load:
        distinct_count = blacklist.distinct().count()
        load.replace(
            BLACKLIST_FILTER,
            bloom.build_bloom_filter(blacklist, "passport_num", distinct_count),
        )
    passports = (
        feeds.read(CLIENT_SNAPSHOTS)
        .filter("passport_num IS NOT NULL")
        .groupBy("passport_num")
        .agg(expr("count(DISTINCT client_id) AS clients"))
    )
    bloom_filter = load.read(BLACKLIST_FILTER)
    return bloom.with_membership(
        passports, "passport_num", bloom_filter, "maybe_listed"
    )
