"""Read, audit, repair and migrate the card history written by the legacy loader.

The legacy history has no integrity guarantees: a card may have any number of duplicate,
overlapping or open rows. Rows are therefore aggregated or partitioned by day before any
per-card sort.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.times import DAY, start_of_day
from cardwarden.operators.history import versions_valid_at
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import Neighbour, neighbours_by_slot
from cardwarden.operators.staging import deduplicate_snapshots
from cardwarden.schemas import CARDS, LEGACY_CARD_HISTORY, OPEN_END, Table
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import Feeds, filter_by_feed_dates
from cardwarden.storage.warehouse import Warehouse

MERGED_HISTORY = LEGACY_CARD_HISTORY.named("MERGED_CARD_HISTORY")
REPAIRED_HISTORY = LEGACY_CARD_HISTORY.named("REPAIRED_CARD_HISTORY")
DISCARDED_VERSIONS = Table(
    "DISCARDED_CARD_VERSIONS", (*LEGACY_CARD_HISTORY.fields, "copies bigint")
)

IS_OPEN = f"effective_to = {OPEN_END}"


def active_card_view(
    spark: SparkSession, data_dir: str, time: str = "2024-02-01 00:00:00"
) -> DataFrame:
    """Return the card versions active at ``time``, with the active version count per card."""
    active_versions = versions_valid_at(
        Feeds(spark, data_dir).read(LEGACY_CARD_HISTORY), time
    )
    active_counts = active_versions.groupBy("card_num").agg(
        expr("count(*) AS active_rows")
    )
    return lookup_join(
        active_versions.select("card_num", "account_num"), active_counts, "card_num"
    )


def audit_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with duplicates, inverted periods, overlaps, gaps, or not exactly one open row."""
    return find_history_issues(Feeds(spark, data_dir).read(LEGACY_CARD_HISTORY))


def repair_history_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the history with rebuilt start times, and save discarded rows to a separate table."""
    history = Feeds(spark, data_dir).read(LEGACY_CARD_HISTORY)
    with Warehouse(spark, warehouse_dir).load() as load:
        writes = [
            partial(load.replace, REPAIRED_HISTORY, repair_history(history)),
            partial(load.replace, DISCARDED_VERSIONS, find_discarded_versions(history)),
        ]
        run_concurrently(spark, writes)
    return load.read(REPAIRED_HISTORY)


def merge_into_stored_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy history and merge the first card snapshot into it."""
    feeds = Feeds(spark, data_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        if load.has(MERGED_HISTORY):
            history = load.read(MERGED_HISTORY)
        else:
            history = (
                feeds.read(LEGACY_CARD_HISTORY)
                .filter("card_num IS NOT NULL")
                .distinct()
            )
        for day in feeds.dates(CARDS.feed)[:1]:
            history = merge_snapshot(
                history, filter_by_feed_dates(feeds.read(CARDS.feed), [day]), day
            )
        load.replace(MERGED_HISTORY, history)
    return load.read(MERGED_HISTORY)


def find_history_issues(history: DataFrame) -> DataFrame:
    """Return one row per card and issue, with the card's number of distinct ``versions``.

    Inverted periods are excluded from the overlap and gap checks. These checks compare each start
    time with the latest preceding end time, first within each day and then across days.
    """
    versions = history.filter("card_num IS NOT NULL").groupBy(*history.columns).count()
    is_valid_period = "effective_from <= effective_to"
    start = expr(f"IF({is_valid_period}, effective_from, NULL) AS start")
    start_stats = versions.groupBy("card_num", start).agg(
        expr("count(*) AS versions"),
        expr("max(count) AS copies"),
        expr(f"count_if({IS_OPEN}) AS open_rows"),
        expr(f"max(effective_to) FILTER (WHERE {is_valid_period}) AS end"),
    )
    count_aggs = [
        expr("sum(versions) AS versions"),
        expr("max(copies) AS copies"),
        expr("sum(open_rows) AS open_rows"),
    ]
    daily_stats = (
        _add_max_previous_end(
            start_stats.selectExpr("*", "to_date(start) AS day"), "card_num, day"
        )
        .selectExpr("*", "start > reach + INTERVAL 1 SECOND AS after_gap")
        .groupBy("card_num", "day")
        .agg(
            *count_aggs,
            expr("min(start) AS start"),
            expr("max(end) AS end"),
            expr(
                "max(start <= reach OR (start IS NOT NULL AND versions > 1)) AS overlap"
            ),
            expr("max(after_gap) AS gap_within_day"),
            expr(
                "max(start) FILTER (WHERE after_gap IS NOT FALSE) AS last_uncovered_start"
            ),
        )
    )
    card_stats = (
        _add_max_previous_end(daily_stats, "card_num")
        .groupBy("card_num")
        .agg(
            *count_aggs,
            expr("max(start IS NULL) AS inverted"),
            expr("max(overlap OR start <= reach) AS overlap"),
            expr(
                "max(coalesce(last_uncovered_start > reach + INTERVAL 1 SECOND, gap_within_day))"
            ).alias("gap"),
        )
    )
    checks = {
        "repeat": "copies > 1",
        "many_open": "open_rows > 1",
        "none_open": "open_rows = 0",
        "inverted": "inverted",
        "overlap": "overlap",
        "gap": "gap",
    }
    issue_exprs = ", ".join(
        f"IF({check}, '{issue}', NULL)" for issue, check in checks.items()
    )
    return card_stats.selectExpr(
        "card_num", f"explode(array_compact(array({issue_exprs}))) AS issue", "versions"
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Keep one version per card and end time, starting one second after the previous version ends.

    The legacy loader's end times are reliable, but its start times are not.
    """
    with_previous_end = neighbours_by_slot(
        _deduplicate_versions(history),
        "card_num",
        ["effective_to"],
        {"previous_end": Neighbour("effective_to", -1)},
        slot_seconds=DAY,
    )
    start = (
        f"coalesce(previous_end + INTERVAL 1 SECOND, {start_of_day(CARDS.first_start)})"
    )
    return with_previous_end.withColumn("effective_from", expr(start)).select(
        *history.columns
    )


def find_discarded_versions(history: DataFrame) -> DataFrame:
    """Return the rows that ``repair_history`` drops, each with its number of dropped ``copies``."""
    signed_counts = history.selectExpr("*", "1 AS copies").unionByName(
        _deduplicate_versions(history).selectExpr("*", "-1 AS copies")
    )
    net_counts = signed_counts.groupBy(*history.columns).agg(
        expr("sum(copies) AS copies")
    )
    return net_counts.filter("copies > 0")


def merge_snapshot(history: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """Merge a raw card snapshot (SCD Type 2), leaving at most one active version per card.

    A card in the snapshot is unchanged only if it has a single open row that is not deleted and
    has the same account. A card missing from the snapshot gets a tombstone if it has an open,
    non-deleted row.
    """
    is_active = f"{IS_OPEN} AND deleted_flg = 0"
    current_state = history.groupBy("card_num").agg(
        expr(f"count_if({IS_OPEN}) AS open_rows"),
        expr(f"count_if({is_active}) AS active_rows"),
        expr(f"max(account_num) FILTER (WHERE {is_active}) AS stored_account"),
    )
    incoming = deduplicate_snapshots(snapshot, CARDS).selectExpr(
        "card_num", "account_num", "true AS delivered"
    )
    is_unchanged = (
        "open_rows <=> 1 AND active_rows <=> 1 AND stored_account <=> account_num"
    )
    inserts = (
        current_state.join(incoming, "card_num", "full")
        .filter(f"IF(delivered, NOT ({is_unchanged}), active_rows > 0)")
        .selectExpr(
            "card_num",
            "IF(delivered, account_num, stored_account) AS account_num",
            "IF(delivered, 0, 1) AS deleted_flg",
            f"""IF(open_rows IS NULL, {start_of_day(CARDS.first_start)}, {start_of_day(day)})
                AS effective_from""",
            f"{OPEN_END} AS effective_to",
        )
    )
    end = f"IF(superseded AND {IS_OPEN}, {start_of_day(day)} - INTERVAL 1 SECOND, effective_to)"
    flagged = lookup_join(
        history, inserts.selectExpr("card_num", "true AS superseded"), "card_num"
    )
    return (
        flagged.withColumn("effective_to", expr(end))
        .drop("superseded")
        .unionByName(inserts)
    )


def _deduplicate_versions(history: DataFrame) -> DataFrame:
    """Keep one row per card and end time, preferring non-deleted rows, then the highest account."""
    priority = (
        "struct(-deleted_flg AS liveness, account_num, effective_from, deleted_flg)"
    )
    grouped = history.filter("card_num IS NOT NULL").groupBy("card_num", "effective_to")
    return grouped.agg(expr(f"max({priority}) AS kept")).selectExpr(
        "card_num",
        "kept.account_num",
        "kept.deleted_flg",
        "kept.effective_from",
        "effective_to",
    )


def _add_max_previous_end(periods: DataFrame, keys: str) -> DataFrame:
    window = f"PARTITION BY {keys} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return periods.selectExpr("*", f"max(end) OVER ({window}) AS reach")
