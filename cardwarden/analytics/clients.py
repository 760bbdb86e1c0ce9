"""Client reports: attribute changes, card ownership, portfolios and expiring documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, to_date, when

from cardwarden.functions.measures import operations
from cardwarden.functions.times import date_literal
from cardwarden.operators.enrichment import with_blacklist_dates, with_owner
from cardwarden.operators.history import versions_valid_at, live_now, tracked_state_sql
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import with_episode
from cardwarden.operators.skew import HotKeys
from cardwarden.plans.star import open_star
from cardwarden.schemas import CLIENTS, MASTER_DIMENSIONS

NOTICE_DAYS = 30


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to a client's name, birth date, passport or phone, with old and new values.

    A client who reappears after a deletion is compared with the last version before the deletion.
    """
    versions = open_star(spark, data_dir).history(CLIENTS).filter("deleted_flg = 0")
    with_previous = versions.selectExpr(
        "*",
        f"lag({tracked_state_sql(CLIENTS)}) OVER (PARTITION BY client_id ORDER BY feed_date) AS old",
    )
    stack_args = ", ".join(
        f"'{c}', string(old.{c}), string({c})" for c in CLIENTS.tracked
    )
    unpivoted = with_previous.filter("old IS NOT NULL").selectExpr(
        "client_id",
        "effective_from AS changed_at",
        f"stack({len(CLIENTS.tracked)}, {stack_args}) AS (attribute, old_value, new_value)",
    )
    return unpivoted.filter("NOT (old_value <=> new_value)")


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge card, account and client histories into contiguous card ownership periods."""
    ownership_keys = ["card_num", "client_id"]
    owners = open_star(spark, data_dir).owners().filter("client_id IS NOT NULL")
    return (
        with_episode(owners, ownership_keys, "effective_from", "effective_to", gap=1)
        .groupBy(*ownership_keys, "episode")
        .agg(
            expr("min(effective_from) AS held_from"),
            expr("max(effective_to) AS held_to"),
        )
        .select("card_num", "held_from", "held_to", "client_id")
    )


def client_portfolio_as_of(
    spark: SparkSession, data_dir: str, time: str = "2024-02-29 12:00:00"
) -> DataFrame:
    """Report each client's account and card counts and passport status at a point in time."""
    star = open_star(spark, data_dir)
    as_of_date = lit(time).cast("date")
    cards, accounts, clients = (
        versions_valid_at(history, time)
        for history in star.histories(MASTER_DIMENSIONS)
    )
    card_counts = cards.groupBy("account_num").agg(expr("count(*) AS cards"))
    holdings = (
        accounts.join(card_counts, "account_num", "left")
        .groupBy(expr("client AS client_id"))
        .agg(
            expr("count(*) AS accounts"),
            count_if(col("valid_to") <= as_of_date).alias("ended_accounts"),
            expr("sum(cards) AS cards"),
        )
    )
    enriched_clients = with_blacklist_dates(
        clients.withColumnRenamed("passport_num", "passport"), star.blacklist()
    )
    status = (
        when(col("listed_from") <= as_of_date, "blacklisted")
        .when(col("passport_valid_to") <= as_of_date, "expired")
        .otherwise("valid")
    )
    count_columns = ["accounts", "ended_accounts", "cards"]
    portfolios = enriched_clients.join(holdings, "client_id", "left").fillna(
        0, count_columns
    )
    return portfolios.select(
        "client_id", "passport", *count_columns, status.alias("passport_status")
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, notice_days: int = NOTICE_DAYS
) -> DataFrame:
    """List passports and contracts about to expire, with their usage, for renewal reminders."""
    star = open_star(spark, data_dir)
    _, accounts, clients = map(live_now, star.histories(MASTER_DIMENSIONS))
    passports = clients.selectExpr(
        "'passport' AS kind",
        "client_id AS business_key",
        "passport_valid_to AS ends_on",
        "phone",
    )
    phones = clients.selectExpr("client_id AS client", "phone")
    contracts = lookup_join(accounts, phones, "client").selectExpr(
        "'contract' AS kind",
        "account_num AS business_key",
        "valid_to AS ends_on",
        "phone",
    )
    expiring = passports.unionByName(contracts).filter(
        f"datediff(ends_on, {date_literal(star.today())}) BETWEEN 1 AND {notice_days}"
    )
    # Ownership changes only at midnight, so pre-aggregate to one owner lookup per card and day.
    by_card_day = star.operations().groupBy("card_num", to_date("trans_date"))
    daily_usage = by_card_day.agg(operations(), expr("max(trans_date) AS trans_date"))
    unpivot_sql = "stack(2, 'passport', client_id, 'contract', account_num) AS (kind, business_key)"
    usage = (
        with_owner(daily_usage, star.owners(), HotKeys())
        .selectExpr(unpivot_sql, "operations", "trans_date")
        .groupBy("kind", "business_key")
        .agg(
            expr("sum(operations) AS operations"), expr("max(trans_date) AS last_used")
        )
    )
    return expiring.join(usage, ["kind", "business_key"], "left").fillna(
        0, ["operations"]
    )
