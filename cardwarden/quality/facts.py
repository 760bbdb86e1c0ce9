"""Data quality checks on the transaction fact table and the warehouse's referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import operations
from cardwarden.operators.history import live_now
from cardwarden.operators.joins import lookup_join, union_all
from cardwarden.plans.star import open_star
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    OPERATION_KEY,
    TERMINALS,
)
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize

# Maps each checked foreign key to the dimension it references.
FOREIGN_KEY_TARGETS = {
    "transaction_card": CARDS,
    "transaction_terminal": TERMINALS,
    "card_account": ACCOUNTS,
    "account_client": CLIENTS,
}


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay, transaction count and distinct cards per feed date and event day."""
    transactions = open_star(spark, data_dir).operations()
    return transactions.groupBy(
        "feed_date", expr("to_date(trans_date) AS event_day")
    ).agg(
        expr("datediff(feed_date, to_date(trans_date)) AS delay_days"),
        operations(),
        expr("count(DISTINCT card_num) AS cards"),
        expr("min(trans_date) AS first_time"),
        expr("max(trans_date) AS last_time"),
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs with multiple fact table versions and list the columns that differ."""
    differs_template = "NOT (min({0}) <=> max({0})) OR count({0}) NOT IN (0, count(*))"
    differing_columns_sql = ", ".join(
        f"IF({differs_template.format(column)}, '{column}', NULL)"
        for column in OPERATION_KEY
        if column != "trans_id"
    )
    transactions = (
        open_star(spark, data_dir).operations().filter("trans_id IS NOT NULL")
    )
    duplicate_ids = transactions.groupBy("trans_id").count().filter("count > 1")
    versions = lookup_join(transactions, duplicate_ids, "trans_id", "left_semi")
    return versions.groupBy("trans_id").agg(
        expr("count(*) AS versions"),
        expr("min(feed_date) AS first_feed"),
        expr("max(feed_date) AS last_feed"),
        expr("min(amt) AS min_amt"),
        expr("max(amt) AS max_amt"),
        expr(f"concat_ws(',', {differing_columns_sql}) AS differing"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card, terminal, account and client references with no active dimension version.

    A transaction's card and terminal must be active at transaction time. A current card or account
    must reference a current row, i.e. one active on the open-ended sentinel date. Versions change
    only at midnight, so references are pre-aggregated by key and day to avoid skew in the join.
    """
    star = open_star(spark, data_dir)
    materialize_steps = [
        partial(materialize, history) for history in star.histories(DIMENSIONS)
    ]
    histories = dict(zip(DIMENSIONS, run_concurrently(spark, materialize_steps)))
    sources = [
        star.operations().selectExpr(
            "stack(2, 'transaction_card', card_num, 'transaction_terminal', terminal)",
            "trans_date",
        ),
        live_now(histories[CARDS]).selectExpr(
            "'card_account'", "account_num", "effective_to"
        ),
        live_now(histories[ACCOUNTS]).selectExpr(
            "'account_client'", "client", "effective_to"
        ),
    ]
    join_keys = ["link", "missing_key"]
    reference_counts = (
        union_all(source.toDF(*join_keys, "time") for source in sources)
        .filter("missing_key IS NOT NULL")
        .groupBy(*join_keys, expr("to_date(time) AS day"))
        .count()
    )
    versions = union_all(
        histories[dimension].selectExpr(
            f"'{foreign_key}' AS link",
            f"{dimension.key} AS missing_key",
            "deleted_flg",
            "to_date(effective_from) AS first_day",
            "to_date(effective_to) AS last_day",
        )
        for foreign_key, dimension in FOREIGN_KEY_TARGETS.items()
    )
    match_counts = (
        reference_counts.join(versions, join_keys, "left")
        .groupBy(*reference_counts.columns)
        .agg(
            expr("count(deleted_flg) AS known"),
            expr(
                "count_if(deleted_flg = 0 AND day BETWEEN first_day AND last_day) AS live"
            ),
        )
    )
    orphans = match_counts.filter("live = 0").groupBy(*join_keys)
    return orphans.agg(
        expr("sum(count) AS orphans"), expr("max(known) > 0 AS ever_known")
    )
