"""Incremental sessionization of the transaction stream by card.

Session aggregates are mergeable, so each batch merges its new transactions into stored sessions
without rescanning the fact table. A late transaction that bridges two sessions merges them. Only
sessions near the batch's active hours are read, and only changed sessions are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions import measures
from cardwarden.functions.times import HOUR, seconds_between, time_bucket
from cardwarden.operators.sequences import with_episode
from cardwarden.operators.skew import find_hot_keys
from cardwarden.operators.spans import ChangeScope, active_hours
from cardwarden.plans.steps import take_transactions
from cardwarden.schemas import FACT_TRANSACTIONS, TRANSACTION_FEED, Partitioning, Table
from cardwarden.storage.warehouse import Load, Version
from cardwarden.streaming.replay import replay
from cardwarden.streaming.revisions import change_log, standing
from cardwarden.streaming.runner import Stream

SESSION_GAP_SECONDS = 1200

# Partition by start and end date so that a batch can prune the sessions it cannot affect.
_SESSIONS = Table(
    "DWH_CARD_SESSIONS",
    (
        "card_num string",
        "started_at timestamp_ntz",
        "ended_at timestamp_ntz",
        "operations bigint",
        "rejects bigint",
        "success_amt decimal(20,2)",
    ),
    Partitioning("days", "concat(to_date(started_at), '_', to_date(ended_at))"),
)
CARD_SESSIONS = change_log(_SESSIONS)


def update_sessions(load: Load, raw: DataFrame) -> None:
    """Ingest a batch of raw transactions and merge the new ones into the stored sessions."""
    take_transactions(load, raw)
    new_txns = load.written(FACT_TRANSACTIONS)
    changes = _read_nearby_session_changes(
        load, ChangeScope.of(active_hours(new_txns, "card_num"), "card_num")
    )
    single_txn_sessions = new_txns.filter("card_num IS NOT NULL").selectExpr(
        "card_num",
        "trans_date AS started_at",
        "trans_date AS ended_at",
        "1L AS operations",
        f"IF({measures.IS_REJECT}, 1L, 0L) AS rejects",
        f"CAST(IF({measures.IS_SUCCESS}, amt, 0) AS decimal(20,2)) AS success_amt",
    )
    partial_sessions = find_hot_keys(new_txns).apart(
        single_txn_sessions, "card_num", lambda rows: rows, _aggregate_by_slot
    )
    load.append_bulk(
        CARD_SESSIONS,
        compute_session_changes(standing(changes), partial_sessions),
        single_txn_sessions,
    )


def read_sessions(version: Version) -> DataFrame:
    return standing(version.read(CARD_SESSIONS))


SESSION_STREAM = Stream((TRANSACTION_FEED,), update_sessions)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's transactions into sessions using a 20-minute inactivity gap."""
    return read_sessions(replay(spark, data_dir, SESSION_STREAM).latest())


def compute_session_changes(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return inserts for new or merged sessions and retractions for the sessions they replace."""
    struct_template = f"struct({', '.join(_SESSIONS.columns[1:])}, {{}} AS change)"
    existing_sessions = sessions.selectExpr(
        "*", f"{struct_template.format('-1L')} AS old"
    )
    intervals = existing_sessions.unionByName(
        partial_sessions, allowMissingColumns=True
    )
    return (
        with_episode(
            intervals, ["card_num"], "started_at", "ended_at", SESSION_GAP_SECONDS
        )
        .groupBy("card_num", "episode")
        .agg(
            *_session_aggregates(),
            expr("collect_list(old) AS old"),
            expr("any(old IS NULL) AS grown"),
        )
        .filter("grown")
        .selectExpr(
            "card_num", f"inline(concat(old, array({struct_template.format('1L')})))"
        )
    )


def _read_nearby_session_changes(load: Load, scope: ChangeScope) -> DataFrame:
    """Read the change log for a small superset of the sessions that ``scope`` can affect.

    A short session starts within an hour of any transaction that merges into it.
    """
    days = scope.reach.days
    partitions = {
        name for name in load.partitions(CARD_SESSIONS) if _covers_any_day(name, days)
    }
    changes = load.read(CARD_SESSIONS, partitions)
    nearby = changes.filter(scope.reach.covers("started_at", "ended_at"))
    is_short = (
        expr(seconds_between("started_at", "ended_at")) <= HOUR - SESSION_GAP_SECONDS
    )
    return scope.keep(nearby.filter(is_short), "started_at").unionByName(
        nearby.filter(~is_short)
    )


def _aggregate_by_slot(singles: DataFrame) -> DataFrame:
    """Pre-aggregate transactions by time bucket to bound the partial sessions per hot card."""
    bucket = expr(f"{time_bucket('started_at', SESSION_GAP_SECONDS)} AS slot")
    return singles.groupBy("card_num", bucket).agg(*_session_aggregates()).drop("slot")


def _session_aggregates() -> list[Column]:
    return [
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(operations) AS operations"),
        expr("sum(rejects) AS rejects"),
        measures.sum_amount("success_amt").alias("success_amt"),
    ]


def _covers_any_day(partition: str, days: set[str]) -> bool:
    start_date, end_date = partition.split("_")
    return any(start_date <= day <= end_date for day in days)
