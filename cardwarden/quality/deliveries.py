"""Data quality checks on the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cardwarden.functions.measures import sum_amount
from cardwarden.operators.history import next_feed_date_sql
from cardwarden.operators.joins import union_all
from cardwarden.operators.staging import (
    transaction_fault,
    valid_blacklist_entries,
    valid_transactions,
)
from cardwarden.schemas import (
    BLACKLIST_FEED,
    DAILY_FEEDS,
    OPERATION_KEY,
    TRANSACTION_FEED,
    Table,
)
from cardwarden.sources.feeds import Feeds

# Maximum length of text columns in downstream databases.
DECLARED_TEXT_LENGTH = 128


def reconcile_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per feed date: rejected, duplicate, previously loaded and new."""
    raw_df = Feeds(spark, data_dir).read(TRANSACTION_FEED)
    raw_counts = raw_df.groupBy("feed_date").agg(
        expr("count(*) AS delivered"), count(transaction_fault()).alias("refused")
    )
    transaction_feed_dates = (
        valid_transactions(raw_df)
        .groupBy(*OPERATION_KEY)
        .agg(expr("sort_array(collect_set(feed_date)) AS days"))
        .selectExpr("amt", "posexplode(days) AS (earlier_deliveries, feed_date)")
    )
    load_stats = transaction_feed_dates.groupBy("feed_date").agg(
        expr("count_if(earlier_deliveries > 0) AS known"),
        expr("count_if(earlier_deliveries = 0) AS loaded"),
        sum_amount("amt", "earlier_deliveries = 0").alias("loaded_amt"),
    )
    daily_stats = raw_counts.join(load_stats, "feed_date", "left").fillna(0)
    return daily_stats.selectExpr(
        "feed_date",
        "delivered",
        "refused",
        "delivered - refused - known - loaded AS repeated",
        "known",
        "loaded",
        "loaded_amt",
    )


def blacklist_dropped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries dropped from the blacklist feed, which should be cumulative within a month."""
    feeds = Feeds(spark, data_dir)
    entries = valid_blacklist_entries(feeds.read(BLACKLIST_FEED)).distinct()
    with_next_dates = entries.selectExpr(
        "*",
        f"{next_feed_date_sql(feeds.dates(BLACKLIST_FEED))} AS dropped_on",
        """lead(feed_date) OVER (PARTITION BY passport_num, entry_dt ORDER BY feed_date)
            AS returned_on""",
    )
    same_month = "trunc(dropped_on, 'month') = trunc(feed_date, 'month')"
    return with_next_dates.filter(
        f"{same_month} AND NOT (returned_on <=> dropped_on)"
    ).drop("feed_date")


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile text columns per feed and date for null, empty, padded and overlong values."""
    feeds = Feeds(spark, data_dir)
    unpivoted_df = union_all(
        _unpivot_text_columns(feeds.read(feed), feed) for feed in DAILY_FEEDS
    )
    group_keys = ("tbl_name", "feed_date", "col_name")
    value_counts = unpivoted_df.groupBy(*group_keys, "value").count()
    metric_conditions = {
        "row_count": "true",
        "null_count": "value IS NULL",
        "empty_count": "value = ''",
        "padded_count": "startswith(value, ' ') OR endswith(value, ' ')",
        "too_long_count": f"length(value) > {DECLARED_TEXT_LENGTH}",
    }
    return value_counts.groupBy(*group_keys).agg(
        *[
            expr(f"sum(IF({cond}, count, 0)) AS {name}")
            for name, cond in metric_conditions.items()
        ],
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
    )


def _unpivot_text_columns(df: DataFrame, feed: Table) -> DataFrame:
    text_columns = [column for column, dtype in feed.types.items() if dtype == "string"]
    unpivoted_df = df.unpivot("feed_date", text_columns, "col_name", "value")
    return unpivoted_df.selectExpr(f"'{feed.name}' AS tbl_name", "*")
