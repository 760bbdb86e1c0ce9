"""Read the raw feeds with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import date_literal
from cardwarden.schemas import TRANSACTION_FEED, Table
from cardwarden.session import run_concurrently

# Supported file formats and their reader options. A CSV header must match the schema.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "sep": ";",
        "escape": '"',
        "header": True,
        "enforceSchema": False,
        "columnPruning": False,
    },
}
TEXT_FORMATS = ("json", "csv")

# Quarantine table for text feed lines that are truncated or do not match the schema.
UNREADABLE_LINES = Table(
    "QRN_UNREADABLE_LINES",
    ("feed string", "file_path string", "line string", "feed_date date"),
)


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct dates in ``column``. One row per day keeps the result small."""
    days_df = (
        df.selectExpr(f"to_date({column}) AS day").filter("day IS NOT NULL").distinct()
    )
    return sorted(row.day for row in days_df.collect())


def filter_by_feed_dates(df: DataFrame, feed_dates: Collection[date]) -> DataFrame:
    """Filter a feed to the given business dates."""
    return df.filter(_feed_date_in_sql(feed_dates))


class Feeds:
    """Reader for a folder of feeds, each stored as ``NAME.parquet`` or in another of ``FORMATS``.

    A feed may be a single file or a folder partitioned by ``feed_date``. In the latter case,
    partition pruning limits a daily load to its own date.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._rows: dict[Table, DataFrame] = {}
        self._dates: dict[Table, list[date]] = {}

    def replacing(
        self, feed: Table, df: DataFrame, dates: list[date] | None = None
    ) -> Feeds:
        """Return a copy of this reader with ``feed`` overridden by ``df``.

        Pass the feed dates explicitly as ``dates`` if some of them may have no rows.
        """
        feeds = Feeds(self.spark, self.folder, self.file_format)
        feeds._rows = {**self._rows, feed: df}
        feeds._dates = {
            **self._dates,
            feed: dates or collect_distinct_days(df, "feed_date"),
        }
        return feeds

    def only(self, day: date, feeds: Collection[Table]) -> Feeds:
        """Return a reader with ``feeds`` filtered to one date, so date discovery skips the rest."""
        filtered = Feeds(self.spark, self.folder, self.file_format)
        filtered._rows = {
            feed: filter_by_feed_dates(self.read(feed), [day]) for feed in feeds
        }
        empty_flags = run_concurrently(
            self.spark, [filtered.read(feed).isEmpty for feed in feeds]
        )
        filtered._dates = {
            feed: [] if empty else [day] for feed, empty in zip(feeds, empty_flags)
        }
        return filtered

    def read(self, feed: Table) -> DataFrame:
        """Read a feed, excluding malformed records (see ``unreadable``)."""
        if feed not in self._rows and self.file_format in TEXT_FORMATS:
            self._rows[feed] = (
                self._lines(feed).filter("line IS NULL").select(*feed.columns)
            )
        elif feed not in self._rows:
            self._rows[feed] = self._load(feed, feed.ddl)
        return self._rows[feed]

    def unreadable(self, feed: Table, feed_dates: Collection[date]) -> DataFrame:
        """Return a text feed's malformed records whose feed date is null or in ``feed_dates``."""
        condition = f"line IS NOT NULL AND (feed_date IS NULL OR {_feed_date_in_sql(feed_dates)})"
        malformed_df = (
            self._lines(feed)
            .filter(condition)
            .selectExpr("*", f"'{feed.name}' AS feed")
        )
        return malformed_df.select(*UNREADABLE_LINES.columns)

    def dates(self, feed: Table, known: Collection[date] = ()) -> list[date]:
        """Return the sorted business dates on which a feed was delivered.

        Dates in ``known`` are included without rescanning their data.
        """
        if feed not in self._dates:
            remaining_df = self.read(feed).filter(f"NOT ({_feed_date_in_sql(known)})")
            self._dates[feed] = sorted(
                [*known, *collect_distinct_days(remaining_df, "feed_date")]
            )
        return self._dates[feed]

    def all_dates(self, feeds: Collection[Table]) -> list[date]:
        """Return the sorted business dates on which any of the feeds was delivered."""
        dates_per_feed = run_concurrently(
            self.spark, [partial(self.dates, feed) for feed in feeds]
        )
        return sorted(set().union(*dates_per_feed))

    def _load(self, feed: Table, schema: str, **options: object) -> DataFrame:
        path = f"{self.folder}/{feed.name}.{self.file_format}"
        options |= FORMATS[self.file_format]
        return self.spark.read.load(path, self.file_format, schema, **options)

    def _lines(self, feed: Table) -> DataFrame:
        """Read a text feed, keeping the raw text of malformed records in ``line``.

        Dates are cast after reading so that column pruning cannot change whether a row is valid.
        Transactions contain no line breaks, so one large file can be split across many tasks.
        """
        data_columns = feed.columns[:-1]
        schema = ", ".join(
            [
                *(f"{name} string" for name in data_columns),
                "feed_date date",
                "line string",
            ]
        )
        is_multiline = self.file_format == "csv" and feed != TRANSACTION_FEED
        raw_df = self._load(
            feed, schema, columnNameOfCorruptRecord="line", multiLine=is_multiline
        )
        casts = {
            name: f"try_cast({name} AS {dtype})" for name, dtype in feed.types.items()
        }
        types_valid = " AND ".join(
            f"({name} IS NULL) = ({casts[name]} IS NULL)" for name in data_columns
        )
        raw_line_sql = f"concat_ws(';', {', '.join(data_columns)})"
        return raw_df.selectExpr(
            *[f"{cast} AS {name}" for name, cast in casts.items()],
            f"coalesce(line, IF(feed_date IS NOT NULL AND {types_valid}, NULL, {raw_line_sql})) AS line",
            "_metadata.file_path",
        )


def _feed_date_in_sql(feed_dates: Collection[date]) -> str:
    return (
        f"feed_date IN ({', '.join(map(date_literal, feed_dates))})"
        if feed_dates
        else "false"
    )
