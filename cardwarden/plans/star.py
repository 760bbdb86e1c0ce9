"""The star schema of fact tables and dimension histories used by all rules and reports.

Tables are either read from a stored warehouse or derived from the raw feeds at query time, so
every report can run on either source.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import date_literal
from cardwarden.operators.enrichment import card_owners, with_owner, with_terminal
from cardwarden.operators.facts import deduplicate_deliveries
from cardwarden.operators.history import build_history, history_as_of
from cardwarden.operators.rules import (
    CITY_LOOKBACK,
    PASSPORT_RULE,
    Rule,
    findings,
    flag_operations,
)
from cardwarden.operators.screening import CandidateFilter
from cardwarden.operators.sieve import thinned_to
from cardwarden.operators.skew import HotKeys, find_hot_keys
from cardwarden.operators.spans import ChangeScope
from cardwarden.operators.staging import (
    TRANSACTION_RENAMES,
    valid_blacklist_entries,
    valid_transactions,
)
from cardwarden.plans.steps import STAR_STEPS, run_steps
from cardwarden.schemas import (
    BLACKLIST_FEED,
    DAILY_FEEDS,
    DIMENSIONS,
    BLACKLIST_KEY,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    MASTER_DIMENSIONS,
    OPERATION_KEY,
    TERMINALS,
    TRANSACTION_FEED,
    Dimension,
)
from cardwarden.session import run_concurrently
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.scratch import Materializer, materialize
from cardwarden.storage.warehouse import Version, Warehouse


class StarSchema(ABC):
    """Base class exposing the two fact tables, four dimensions and the joins between them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._histories: dict[Dimension, DataFrame] = {}
        self._hot: HotKeys | None = None
        self._finding_hot = Lock()

    @abstractmethod
    def operations(self) -> DataFrame:
        """Return deduplicated operations, each with its earliest ``feed_date``."""

    @abstractmethod
    def blacklist(self) -> DataFrame:
        """Return deduplicated blacklist entries, each with its earliest ``feed_date``."""

    @abstractmethod
    def today(self) -> date | None:
        """Return the latest business date with transactions."""

    @abstractmethod
    def _history(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's full SCD Type 2 history."""

    @abstractmethod
    def _transaction_scan(self) -> DataFrame:
        """Return a plain scan with at least the rows of ``operations``, for hot key detection."""

    def history(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._histories:
            self._histories[dimension] = self._history(dimension)
        return self._histories[dimension]

    def histories(self, dimensions: Collection[Dimension]) -> list[DataFrame]:
        """Build the histories of several dimensions concurrently."""
        return run_concurrently(
            self.spark, [partial(self.history, dim) for dim in dimensions]
        )

    def hot(self) -> HotKeys:
        """Return the hot keys: cards and terminals with too many operations for one task."""
        with self._finding_hot:
            if self._hot is None:
                self._hot = find_hot_keys(self._transaction_scan())
        return self._hot

    def owners(self, *, listing: bool = False) -> DataFrame:
        """Return card ownership history, with the owner's blacklist status if ``listing`` is set."""
        blacklist = self.blacklist() if listing else None
        return card_owners(*self.histories(MASTER_DIMENSIONS), blacklist)

    def located(self) -> DataFrame:
        """Return operations enriched with terminal type and city."""
        tasks = [self.operations, partial(self.history, TERMINALS), self.hot]
        operations, terminals, hot_keys = run_concurrently(self.spark, tasks)
        return with_terminal(operations, self._built_once(terminals), hot_keys)

    def enriched(self) -> DataFrame:
        """Return operations enriched with terminal, account and client attributes."""
        return with_owner(
            *run_concurrently(self.spark, [self.located, self.owners]), self.hot()
        )

    def flagged(self, rules: Collection[Rule]) -> DataFrame:
        """Return operations with their owner and rule flags, reading only what the rules need."""
        tasks = [
            (
                self.located
                if any(rule.lookback is CITY_LOOKBACK for rule in rules)
                else self.operations
            ),
            partial(self.owners, listing=PASSPORT_RULE in rules),
            self.hot,
        ]
        operations, owners, hot_keys = run_concurrently(self.spark, tasks)
        return flag_operations(operations, self._built_once(owners), rules, hot_keys)

    def findings(self, rules: Collection[Rule]) -> DataFrame:
        """Return one row per operation and violated rule."""
        return findings(self.flagged(rules), rules)

    def _built_once(self, dimension: DataFrame) -> DataFrame:
        """Materialize a dimension that the hot and non-hot card branches would each recompute."""
        return materialize(dimension) if self.hot().any_in("card_num") else dimension


class DerivedStar(StarSchema):
    """Star schema derived from raw feeds, equivalent to loading all of their deliveries."""

    def __init__(self, feeds: Feeds):
        super().__init__(feeds.spark)
        self.feeds = feeds

    def operations(self) -> DataFrame:
        valid_rows = valid_transactions(self.feeds.read(TRANSACTION_FEED))
        return deduplicate_deliveries(valid_rows, OPERATION_KEY)

    def blacklist(self) -> DataFrame:
        return deduplicate_deliveries(
            valid_blacklist_entries(self.feeds.read(BLACKLIST_FEED)), BLACKLIST_KEY
        )

    def today(self) -> date | None:
        return max(self.feeds.dates(TRANSACTION_FEED), default=None)

    def _history(self, dimension: Dimension) -> DataFrame:
        feed = dimension.feed
        return build_history(self.feeds.read(feed), dimension, self.feeds.dates(feed))

    def _transaction_scan(self) -> DataFrame:
        return self.feeds.read(TRANSACTION_FEED).withColumnsRenamed(TRANSACTION_RENAMES)


class StoredStar(StarSchema):
    """Star schema read from a single warehouse version."""

    def __init__(self, version: Version):
        super().__init__(version.spark)
        self.version = version

    def operations(self) -> DataFrame:
        return self.version.read(FACT_TRANSACTIONS)

    def blacklist(self) -> DataFrame:
        return self.version.read(FACT_BLACKLIST)

    def today(self) -> date | None:
        return max(self.version.loaded_dates(FACT_TRANSACTIONS), default=None)

    def through(
        self,
        candidate_filter: CandidateFilter,
        store: Materializer,
        owners: DataFrame | None = None,
    ) -> StoredStar:
        """Return a star schema restricted to the operations that pass ``candidate_filter``."""
        candidates = store(candidate_filter.operations(self.operations()), packed=True)
        days = self.version.partitions(FACT_TRANSACTIONS)
        return FilteredStar(self.version, candidates, candidates, days, owners)

    def screened(self, store: Materializer = materialize) -> StoredStar:
        """Pre-filter to far fewer operations without changing the findings of the four rules."""
        owners = self._stored_owners(store)
        terminals = self.history(TERMINALS)
        latest_date = self.today() or date.min
        candidate_filter = CandidateFilter.for_all_rules(
            self.operations(), terminals, owners, latest_date, store
        )
        return self.through(candidate_filter, store, candidate_filter.owners(owners))

    def _stored_owners(self, store: Materializer) -> DataFrame:
        return store(self.owners(listing=True))

    def owners_of(self, card_keys: DataFrame) -> DataFrame:
        """Return owners with blacklist status for at least every ``card_num`` in ``card_keys``."""
        cards, accounts, clients = self.histories(MASTER_DIMENSIONS)
        cards = thinned_to(cards, card_keys, "card_num", materialize)
        return materialize(card_owners(cards, accounts, clients, self.blacklist()))

    def _history(self, dimension: Dimension) -> DataFrame:
        return self.version.read(dimension.history)

    def _transaction_scan(self) -> DataFrame:
        return self.operations()


class FilteredStar(StoredStar):
    """Stored star schema whose operations are a subset of a ``scan`` of selected day partitions.

    Pass ``owners``, including blacklist status, to reuse a precomputed result.
    """

    def __init__(
        self,
        version: Version,
        operations: DataFrame,
        scan: DataFrame,
        days: set[str],
        owners: DataFrame | None = None,
    ):
        super().__init__(version)
        self._operations = operations
        self._owners = owners
        self.scan = scan
        self.days = days

    def operations(self) -> DataFrame:
        return self._operations

    def owners(self, *, listing: bool = False) -> DataFrame:
        return super().owners(listing=listing) if self._owners is None else self._owners

    def _stored_owners(self, store: Materializer) -> DataFrame:
        return super()._stored_owners(store) if self._owners is None else self._owners

    def _transaction_scan(self) -> DataFrame:
        return self.scan

    def _built_once(self, dimension: DataFrame) -> DataFrame:
        return super()._built_once(dimension) if self._owners is None else dimension


class PointInTimeStar(StoredStar):
    """Stored star schema as of ``day``, excluding all later deliveries."""

    def __init__(self, version: Version, day: date):
        super().__init__(version)
        self.day = day

    def operations(self) -> DataFrame:
        return super().operations().filter(f"feed_date <= {date_literal(self.day)}")

    def blacklist(self) -> DataFrame:
        return super().blacklist().filter(f"feed_date <= {date_literal(self.day)}")

    def today(self) -> date | None:
        return self.day

    def _history(self, dimension: Dimension) -> DataFrame:
        return history_as_of(super()._history(dimension), self.day)

    def narrowed(self, scope: ChangeScope, owners: DataFrame) -> FilteredStar:
        """Return a star schema restricted to the operations covered by ``scope``."""
        scan = self.operations().filter(scope.reach.covers("trans_date"))
        operations = scope.keep(scan, "trans_date")
        star = FilteredStar(self.version, operations, scan, scope.reach.days, owners)
        star._histories = {dim: self.history(dim) for dim in DIMENSIONS}
        return star


def open_star(spark: SparkSession, folder: str) -> StarSchema:
    """Open the star schema for a folder containing either a warehouse or raw feeds."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return StoredStar(warehouse.latest())
    return DerivedStar(Feeds(spark, folder))


def open_stored_star(spark: SparkSession, folder: str) -> StoredStar:
    """Like ``open_star``, but load raw feeds once up front for jobs that read them repeatedly."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return StoredStar(warehouse.latest())
    feeds = Feeds(spark, folder)
    with Warehouse(spark).load() as load:
        run_steps(load, feeds, STAR_STEPS, feeds.all_dates(DAILY_FEEDS))
    return StoredStar(load)
