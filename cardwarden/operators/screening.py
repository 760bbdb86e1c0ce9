"""Prefilter operations using cheap aggregates, so that only candidates need to be sorted.

A card-day is a candidate if the card was used in multiple cities, or was declined at least three
times with two in the same clock hour, which holds for every probing sequence. Each day includes
the last hour of the previous day. No rule looks back further, so other days cannot contain a
sequence rule finding.

Only whole card-hours are dropped, which cannot cause false positives (see ``operators.spans``).
Hash collisions between cards or terminals only produce extra candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.measures import IS_REJECT
from cardwarden.functions.times import DAY, HOUR, date_literal, time_bucket
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.rules import PROBING_LOOKBACK
from cardwarden.operators.sieve import KeyBloomFilter
from cardwarden.storage.scratch import Materializer

CARD_HASH = "hash(card_num)"
DAY_BUCKETS = (
    time_bucket("trans_date", DAY),
    f"floor((unix_timestamp(trans_date) + {HOUR}) / {DAY})",
)

# Sentinels outside the date range: all of a card's days are candidates, or at least one is.
EVERY_DAY, SOME_DAY = str(1 << 40), str(1 << 41)

HAS_MULTIPLE_CITIES = "cities > 1"
HAS_REPEATED_DECLINES = f"refusals >= {len(PROBING_LOOKBACK.neighbours)} AND refusals > bit_count(refused_hours)"
DECLINE_AGGREGATES = (
    "count(refused_hour) AS refusals",
    "bit_or(refused_hour) AS refused_hours",
)


@dataclass(frozen=True)
class CandidateFilter:
    """A Bloom filter of the card-days that may contain a rule violation."""

    sieve: KeyBloomFilter

    @classmethod
    def for_moves(
        cls, operations: DataFrame, terminals: DataFrame, store: Materializer
    ) -> CandidateFilter:
        return cls._of(
            _aggregate_card_days(operations, terminals).filter(HAS_MULTIPLE_CITIES),
            store,
        )

    @classmethod
    def for_probing(cls, operations: DataFrame, store: Materializer) -> CandidateFilter:
        by_card_day = _project_card_usage(operations.filter(IS_REJECT)).groupBy(
            "card", "day"
        )
        return cls._of(
            by_card_day.agg(*map(expr, DECLINE_AGGREGATES)).filter(
                HAS_REPEATED_DECLINES
            ),
            store,
        )

    @classmethod
    def for_all_rules(
        cls,
        operations: DataFrame,
        terminals: DataFrame,
        owners: DataFrame,
        as_of_date: date,
        store: Materializer,
    ) -> CandidateFilter:
        """Build a filter covering all four rules.

        It matches sequence rule candidates, days after ``as_of_date``, and all days of cards whose
        passport or contract is invalid by that date.
        """
        as_of_sql = date_literal(as_of_date)
        candidate_days = _aggregate_card_days(operations, terminals).filter(
            f"{HAS_MULTIPLE_CITIES} OR {HAS_REPEATED_DECLINES} OR day > unix_date({as_of_sql})"
        )
        invalid_cards = owners.filter(
            f"""least(passport_valid_to, listed_from, valid_to)
            <= least(to_date(effective_to), {as_of_sql})"""
        ).selectExpr(f"{CARD_HASH} AS card", f"{EVERY_DAY} AS day")
        return cls._of(
            candidate_days.select("card", "day").unionByName(invalid_cards), store
        )

    def operations(self, operations: DataFrame) -> DataFrame:
        """Return the operations that may violate a rule, along with their lookback context."""
        return self.sieve.keep(
            operations.filter("card_num IS NOT NULL"),
            CARD_HASH,
            (*DAY_BUCKETS, EVERY_DAY),
        )

    def owners(self, owners: DataFrame) -> DataFrame:
        """Return the ownership periods of cards that may violate a rule."""
        return self.sieve.keep(owners, CARD_HASH, (SOME_DAY,))

    @classmethod
    def _of(cls, candidate_days: DataFrame, store: Materializer) -> CandidateFilter:
        return cls(KeyBloomFilter.of(candidate_days, "card", store, ("day", SOME_DAY)))


def _project_card_usage(operations: DataFrame) -> DataFrame:
    return operations.filter("card_num IS NOT NULL").selectExpr(
        f"{CARD_HASH} AS card",
        "hash(terminal) AS place",
        f"IF({IS_REJECT}, shiftleft(1, hour(trans_date)), NULL) AS refused_hour",
        f"explode(sequence({', '.join(DAY_BUCKETS)})) AS day",
    )


def _aggregate_card_days(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Compute upper bounds for ``cities`` and ``refusals`` per card-day.

    Counts may be overestimated because a terminal is joined to every city in its history.
    """
    terminal_cities = terminals.filter(
        "deleted_flg = 0 AND terminal_city IS NOT NULL"
    ).selectExpr("hash(terminal_id) AS place", "terminal_city")
    card_usage = lookup_join(
        _project_card_usage(operations), terminal_cities.distinct(), "place"
    )
    city_stats = card_usage.groupBy("card", "day", "terminal_city").agg(
        *map(expr, DECLINE_AGGREGATES)
    )
    return city_stats.groupBy("card", "day").agg(
        expr("count(terminal_city) AS cities"),
        expr("sum(refusals) AS refusals"),
        expr("bit_or(refused_hours) AS refused_hours"),
    )
