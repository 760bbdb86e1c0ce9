"""Join the transaction stream with the blacklist stream, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.enrichment import (
    summarize_blacklist,
    with_blacklist_dates,
    with_owner,
)
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sieve import thinned_to
from cardwarden.operators.skew import find_hot_keys
from cardwarden.plans.star import StoredStar
from cardwarden.plans.steps import (
    history_step,
    take_blacklist_entries,
    take_transactions,
)
from cardwarden.schemas import (
    BLACKLIST_FEED,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    MASTER_DIMENSIONS,
    TRANSACTION_FEED,
    Table,
)
from cardwarden.session import run_concurrently
from cardwarden.storage.warehouse import Load, Version
from cardwarden.streaming.replay import replay
from cardwarden.streaming.runner import Stream

# Hits are never retracted, so this table is append-only. The entry date can be backdated, so it is
# joined at read time.
BLACKLIST_HITS = Table(
    "ALR_BLACKLIST_HITS",
    (
        "trans_id string",
        "card_num string",
        "event_dt timestamp_ntz",
        "amt decimal(10,2)",
        "client_id string",
        "passport string",
    ),
)


def match_batch(load: Load, transactions: DataFrame, entries: DataFrame) -> None:
    """Ingest a batch of both feeds and join each side's new rows with all rows of the other."""
    ingest_tasks = [
        partial(take_transactions, load, transactions),
        partial(take_blacklist_entries, load, entries),
    ]
    run_concurrently(load.spark, ingest_tasks)
    blacklisted = load.stage(_blacklisted_card_periods(load))
    newly_blacklisted = blacklisted.filter("NOT (listed_from <=> was_listed_from)")
    (min_date,) = newly_blacklisted.selectExpr("min(listed_from)").first()
    days = {
        day
        for day in load.partitions(FACT_TRANSACTIONS)
        if min_date and day >= str(min_date)
    }

    prefilter_by_card = partial(thinned_to, key="card_num", store=load.stage)
    new_txns = prefilter_by_card(load.written(FACT_TRANSACTIONS), blacklisted)
    existing_txns = prefilter_by_card(
        load.before.read(FACT_TRANSACTIONS, days), newly_blacklisted
    )
    hot_keys = find_hot_keys(new_txns.unionByName(existing_txns))
    new_matches = with_owner(new_txns, blacklisted, hot_keys)
    retroactive_matches = with_owner(existing_txns, newly_blacklisted, hot_keys).filter(
        "was_listed_from IS NULL OR to_date(trans_date) < was_listed_from"
    )
    hits = new_matches.unionByName(retroactive_matches).filter(
        "to_date(trans_date) >= listed_from"
    )
    load.append(BLACKLIST_HITS, hits.withColumnRenamed("trans_date", "event_dt"))


BLACKLIST_STREAM = Stream(
    (TRANSACTION_FEED, BLACKLIST_FEED),
    match_batch,
    tuple(map(history_step, MASTER_DIMENSIONS)),
)


def stream_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with a blacklisted passport, even if a backdated entry arrives later."""
    return read_hits(replay(spark, data_dir, BLACKLIST_STREAM).latest())


def read_hits(version: Version) -> DataFrame:
    """Return the stored hits, each with the earliest ``entry_dt`` of its passport."""
    hits = with_blacklist_dates(
        version.read(BLACKLIST_HITS), version.read(FACT_BLACKLIST)
    )
    return hits.selectExpr(*BLACKLIST_HITS.columns, "listed_from AS entry_dt")


def _blacklisted_card_periods(load: Load) -> DataFrame:
    """Return blacklisted owners' card periods with the current and pre-batch blacklist dates."""
    owners = StoredStar(load).owners(listing=True).filter("listed_from IS NOT NULL")
    previous_blacklist = summarize_blacklist(load.before.read(FACT_BLACKLIST))
    previous_dates = previous_blacklist.selectExpr(
        "passport", "listed_from AS was_listed_from"
    )
    return lookup_join(owners, previous_dates, "passport")
