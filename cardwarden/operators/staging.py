"""Validate the raw feeds, splitting them into typed rows and rejected rows with a reason.

Columns that a function does not reference, such as ``feed_date`` or a file path, pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from cardwarden.functions.parsing import (
    is_valid_amount,
    is_valid_timestamp,
    parse_short_date,
    parse_amount,
    parse_timestamp,
)
from cardwarden.operators.joins import lookup_join
from cardwarden.schemas import SNAPSHOT_RENAMES, Dimension

# Mappings from feed column names to warehouse column names.
TRANSACTION_RENAMES = {
    "transaction_id": "trans_id",
    "transaction_date": "trans_date",
    "amount": "amt",
}
BLACKLIST_RENAMES = {"passport": "passport_num", "entry_date": "entry_dt"}


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp and amount, typed and renamed. Duplicates are kept."""
    valid = raw.filter(
        is_valid_timestamp("transaction_date") & is_valid_amount("amount")
    )
    parsed_columns = {
        "transaction_date": parse_timestamp("transaction_date"),
        "amount": parse_amount("amount"),
    }
    return valid.withColumns(parsed_columns).withColumnsRenamed(TRANSACTION_RENAMES)


def transaction_fault() -> Column:
    """Return the first rejection reason for a transaction row, or null if it is valid."""
    return (
        when(_is_blank("transaction_date"), "missing_time")
        .when(~is_valid_timestamp("transaction_date"), "bad_time")
        .when(_is_blank("amount"), "missing_amount")
        .when(~is_valid_amount("amount"), "bad_amount")
    )


def refused_transactions(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``valid_transactions``, with a ``reason`` column."""
    return raw.withColumn("reason", transaction_fault()).filter("reason IS NOT NULL")


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Parse and validate all rows in one pass, with the same types as ``valid_transactions``.

    For invalid rows, the ``refused`` struct holds the raw values and the rejection reason.
    """
    derived_columns = {
        "refused": expr(
            f"IF(reason IS NULL, NULL, struct({', '.join(raw.columns)}, reason))"
        ),
        "transaction_date": parse_timestamp("transaction_date"),
        "amount": parse_amount("amount"),
    }
    validated = raw.withColumn("reason", transaction_fault()).withColumns(
        derived_columns
    )
    return validated.drop("reason").withColumnsRenamed(TRANSACTION_RENAMES)


def valid_blacklist_entries(raw: DataFrame) -> DataFrame:
    """Return entries with a passport and a valid date, typed and renamed. Duplicates are kept."""
    parsed = raw.withColumn("entry_date", parse_short_date("entry_date"))
    valid = parsed.filter("passport <> '' AND entry_date IS NOT NULL")
    return valid.withColumnsRenamed(BLACKLIST_RENAMES)


def blacklist_fault() -> Column:
    """Return the first rejection reason for a blacklist entry, or null if it is valid."""
    return (
        when(_is_blank("passport"), "missing_passport")
        .when(_is_blank("entry_date"), "missing_date")
        .when(parse_short_date("entry_date").isNull(), "bad_date")
    )


def refused_blacklist_entries(raw: DataFrame) -> DataFrame:
    """Return the raw entries rejected by ``valid_blacklist_entries``, with a ``reason`` column."""
    return raw.withColumn("reason", blacklist_fault()).filter("reason IS NOT NULL")


def select_keyed_rows(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return snapshot rows with a non-null key, using the warehouse column names."""
    return raw.withColumnsRenamed(SNAPSHOT_RENAMES).filter(
        f"{dimension.key} IS NOT NULL"
    )


def precedence_sql(dimension: Dimension) -> str:
    """Build the SQL struct of attributes whose maximum selects the row to keep for a key.

    Rows are compared by ``update_dt`` first, with the other attributes as tie-breakers, so the
    result is deterministic. Using an aggregate also allows partial aggregation before the shuffle.
    """
    sort_columns = sorted(
        dimension.attributes, key=lambda column: column != "update_dt"
    )
    return f"struct({', '.join(sort_columns)})"


def deduplicate_snapshots(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the highest-precedence row for each key in each snapshot."""
    deduplicated = (
        select_keyed_rows(raw, dimension)
        .groupBy(dimension.key, "feed_date")
        .agg(expr(f"max({precedence_sql(dimension)}) AS winner"))
    )
    attributes = [f"winner.{column}" for column in dimension.attributes]
    return deduplicated.selectExpr(dimension.key, *attributes, "feed_date")


def keyless_rows(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the raw snapshot rows that have a null key, with a ``reason`` column."""
    source_key = dimension.feed.columns[0]
    return raw.filter(f"{source_key} IS NULL").selectExpr(
        "*", "'missing_key' AS reason"
    )


def find_conflicting_rows(
    raw: DataFrame, deduplicated: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return snapshot rows that differ from the row kept for their key, with a ``reason``."""
    retained = deduplicated.selectExpr(
        dimension.key, "feed_date", f"{precedence_sql(dimension)} AS winner"
    )
    joined = lookup_join(
        select_keyed_rows(raw, dimension),
        retained,
        [dimension.key, "feed_date"],
        "inner",
    )
    conflicts = joined.filter(f"NOT ({precedence_sql(dimension)} <=> winner)")
    raw_conflicts = conflicts.select(*dimension.staging.columns).toDF(
        *dimension.feed.columns
    )
    return raw_conflicts.selectExpr("*", "'conflicting_row' AS reason")


def snapshot_row_counts(raw: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the delivered, null-key, duplicate, conflicting and staged rows in each snapshot."""
    key = dimension.feed.columns[0]
    row_counts = raw.groupBy(*raw.columns).agg(expr("count(*) AS copies"))
    key_counts = row_counts.groupBy("feed_date", key).agg(
        expr("sum(copies) AS copies"), expr("count(*) AS variants")
    )
    return key_counts.groupBy("feed_date").agg(
        expr("sum(copies) AS delivered"),
        expr(f"sum(IF({key} IS NULL, copies, 0)) AS keyless"),
        expr(f"sum(IF({key} IS NULL, 0, copies - variants)) AS repeats"),
        expr(f"sum(IF({key} IS NULL, 0, variants - 1)) AS conflicts"),
        expr(f"count({key}) AS staged"),
    )


def _is_blank(column: str) -> Column:
    return expr(f"{column} IS NULL OR {column} = ''")
