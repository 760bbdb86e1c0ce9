"""Explicit schemas for the feeds and core warehouse tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Partitioning:
    """A stored table's partition column and the SQL expression that derives it.

    If ``gather`` is set, rows are shuffled by the partition column before writing, so that a
    table with many partitions does not get one small file per task and partition.
    ``compression`` is the Parquet codec; tables that grow daily use a high-ratio codec.
    """

    column: str
    expression: str
    gather: bool = True
    compression: str = "zstd"


@dataclass(frozen=True)
class Table:
    """Definition of a feed or stored table. Each field is a ``"name type"`` DDL string."""

    name: str
    fields: tuple[str, ...]
    partitioning: Partitioning | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ", 1) for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(self.fields)

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


def by_event_day(time_column: str) -> Partitioning:
    """Partition by the calendar day of ``time_column``, formatted as ``yyyy-MM-dd``."""
    return Partitioning("event_day", f"to_date({time_column})")


BY_DELIVERY = Partitioning("delivery", "feed_date")


def quarantine_table(feed: Table) -> Table:
    """Return a feed's quarantine table, which holds raw rejected rows and the rejection reason."""
    return Table(f"QRN_{feed.name.upper()}", (*feed.fields, "reason string"))


# Feeds.

TRANSACTION_FEED = Table(
    "transaction_feed",
    (
        "transaction_id string",
        "transaction_date string",
        "amount string",
        "card_num string",
        "oper_type string",
        "oper_result string",
        "terminal string",
        "feed_date date",
    ),
)
BLACKLIST_FEED = Table(
    "blacklist_feed", ("passport string", "entry_date string", "feed_date date")
)
TERMINAL_SNAPSHOTS = Table(
    "terminal_snapshots",
    (
        "terminal_id string",
        "terminal_type string",
        "terminal_city string",
        "terminal_address string",
        "feed_date date",
    ),
)
CARD_SNAPSHOTS = Table(
    "card_snapshots",
    (
        "card_num string",
        "account string",
        "create_dt date",
        "update_dt date",
        "feed_date date",
    ),
)
ACCOUNT_SNAPSHOTS = Table(
    "account_snapshots",
    (
        "account string",
        "valid_to date",
        "client string",
        "create_dt date",
        "update_dt date",
        "feed_date date",
    ),
)
CLIENT_SNAPSHOTS = Table(
    "client_snapshots",
    (
        "client_id string",
        "last_name string",
        "first_name string",
        "patronymic string",
        "date_of_birth date",
        "passport_num string",
        "passport_valid_to date",
        "phone string",
        "create_dt date",
        "update_dt date",
        "feed_date date",
    ),
)
DAILY_FEEDS = (
    TRANSACTION_FEED,
    BLACKLIST_FEED,
    TERMINAL_SNAPSHOTS,
    CARD_SNAPSHOTS,
    ACCOUNT_SNAPSHOTS,
    CLIENT_SNAPSHOTS,
)

VALIDITY_FIELDS = (
    "deleted_flg int",
    "effective_from timestamp_ntz",
    "effective_to timestamp_ntz",
)
LEGACY_CARD_HISTORY = Table(
    "legacy_card_history", ("card_num string", "account_num string", *VALIDITY_FIELDS)
)
INBOX_FILES = Table(
    "inbox_files",
    (
        "file_path string",
        "arrived_at timestamp_ntz",
        "file_text string",
        "file_bytes binary",
    ),
)
FRAUD_REVIEWS = Table(
    "fraud_reviews", ("transaction_id string", "is_fraud int", "reviewed_on date")
)


# Dimensions.

# Sentinel end timestamp for open versions, as an SQL literal.
OPEN_END = "TIMESTAMP_NTZ '2999-12-31 23:59:59'"
OPEN_VERSIONS_PARTITION = "open"
SNAPSHOT_RENAMES = {"account": "account_num"}


@dataclass(frozen=True)
class Dimension:
    """A dimension loaded from daily full snapshots.

    A change in a ``tracked`` column creates a new version. A key's first version is effective
    from ``first_start``, or from its load time if that is None.
    """

    name: str
    feed: Table
    key: str
    tracked: tuple[str, ...]
    first_start: str | None

    @property
    def types(self) -> dict[str, str]:
        """Data types of the key and attributes, by warehouse column name."""
        feed_types = self.feed.types.items()
        return {
            SNAPSHOT_RENAMES.get(c, c): dtype
            for c, dtype in feed_types
            if c != "feed_date"
        }

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.types if column != self.key]

    @property
    def staging(self) -> Table:
        return Table(
            f"STG_{self.name.upper()}",
            (*self._fields(self.attributes), "feed_date date"),
        )

    @property
    def current(self) -> Table:
        fields = (*self._fields(self.attributes), "last_seen date")
        return Table(f"DWH_DIM_{self.name.upper()}", fields)

    @property
    def history(self) -> Table:
        """SCD Type 2 table, one row per version; ``feed_date`` is the snapshot that created it.

        Open and closed versions are partitioned separately, so daily loads never read closed ones.
        """
        state_sql = (
            f"IF(effective_to = {OPEN_END}, '{OPEN_VERSIONS_PARTITION}', 'closed')"
        )
        return Table(
            f"DWH_DIM_{self.name.upper()}_HIST",
            (*self._fields(self.tracked), *VALIDITY_FIELDS, "feed_date date"),
            Partitioning("state", state_sql, gather=False, compression="snappy"),
        )

    def _fields(self, attributes: tuple[str, ...] | list[str]) -> list[str]:
        return [f"{column} {self.types[column]}" for column in (self.key, *attributes)]


CARDS = Dimension("cards", CARD_SNAPSHOTS, "card_num", ("account_num",), "2001-01-01")
ACCOUNTS = Dimension(
    "accounts", ACCOUNT_SNAPSHOTS, "account_num", ("valid_to", "client"), "1900-01-01"
)
CLIENTS = Dimension(
    "clients",
    CLIENT_SNAPSHOTS,
    "client_id",
    (
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ),
    "1900-01-01",
)
TERMINALS = Dimension(
    "terminals",
    TERMINAL_SNAPSHOTS,
    "terminal_id",
    ("terminal_type", "terminal_city", "terminal_address"),
    None,
)
MASTER_DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)
DIMENSIONS = (*MASTER_DIMENSIONS, TERMINALS)


# Facts, report and registry.

OPERATION_FIELDS = (
    "trans_id string",
    "trans_date timestamp_ntz",
    "card_num string",
    "oper_type string",
    "amt decimal(10,2)",
    "oper_result string",
    "terminal string",
)
FACT_TRANSACTIONS = Table(
    "DWH_FACT_TRANSACTIONS",
    (*OPERATION_FIELDS, "feed_date date"),
    by_event_day("trans_date"),
)
FACT_BLACKLIST = Table(
    "DWH_FACT_PASSPORT_BLACKLIST",
    ("passport_num string", "entry_dt date", "feed_date date"),
)
EVENT_FIELDS = (
    "event_dt timestamp_ntz",
    "passport string",
    "fio string",
    "phone string",
    "event_type string",
)
FRAUD_REPORT = Table(
    "REP_FRAUD", (*EVENT_FIELDS, "report_dt date"), by_event_day("event_dt")
)
REGISTRY = Table("META_TABLE", ("tbl_name string", "last_update timestamp_ntz"))

# Deduplication keys for transactions, blacklist entries and reported events.
OPERATION_KEY = tuple(FACT_TRANSACTIONS.columns[:-1])
BLACKLIST_KEY = tuple(FACT_BLACKLIST.columns[:-1])
EVENT_KEY = tuple(FRAUD_REPORT.columns[:-1])
