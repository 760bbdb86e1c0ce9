"""Versioned Parquet tables with atomic multi-table commits, one load at a time.

A load only writes new folders, then publishes a small commit file listing the folders of every
table. Readers use the latest commit file, so they never see a partial load, and a failed job can
simply be rerun. Committed data is never overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.schemas import Table
from cardwarden.session import run_concurrently
from cardwarden.storage.files import Folder, WorkFolder
from cardwarden.storage.scratch import materialize, new_scratch_path, writer

COMMIT_FILE = "_commits/{:010d}.json"
STAGING_DIR = "_staging"

# Initial number of write tasks per rebalanced partition. Adaptive query execution coalesces them
# for small partitions and splits them further for large ones.
WRITERS_PER_PARTITION = 16

# A bulk append writes this many of the largest partitions without a shuffle.
UNGATHERED_PARTITIONS = 16

# Tiered compaction merges a partition's folders once this many are at the same level. A table's
# folder count and write amplification therefore grow logarithmically with the number of loads.
FOLDERS_PER_MERGE = 12
COMPACTED_SUFFIX = "-merged"


class Warehouse:
    """A set of tables under one root folder, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder or new_scratch_path(spark, "warehouse"))

    def exists(self) -> bool:
        return self.folder.exists(COMMIT_FILE.format(1))

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self._version(idx + 1) for idx in range(self._completed_loads())]

    def latest(self) -> Version:
        version_number = self._completed_loads()
        return (
            self._version(version_number)
            if version_number
            else Version(self, 0, {}, {})
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.latest().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a load. Its writes are committed atomically if the block exits without an error."""
        with WorkFolder(self.spark, self.folder.path(STAGING_DIR)) as staging:
            load = Load(self.latest(), staging)
            yield load
            load.merge_folders()
            commit = {"tables": load.tables, "progress": load.progress}
            self.folder.publish(
                COMMIT_FILE.format(load.number), json.dumps(commit).encode()
            )

    def _completed_loads(self) -> int:
        """Count commits by binary search. They are numbered without gaps, so no listing is needed."""

        def is_uncommitted(version_number: int) -> bool:
            return not self.folder.exists(COMMIT_FILE.format(version_number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def _version(self, version_number: int) -> Version:
        commit = json.loads(self.folder.read_text(COMMIT_FILE.format(version_number)))
        return Version(self, version_number, commit["tables"], commit["progress"])


class Version:
    """A snapshot of all tables and each job's progress as of one load."""

    def __init__(
        self, warehouse: Warehouse, version_number: int, tables: dict, progress: dict
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = version_number
        self.tables = tables
        self.progress = progress

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def table_named(self, name: str) -> Table:
        return Table(name, tuple(self.tables[name]["fields"]))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or only the given partitions, pruning the rest before listing files."""
        folders = self._folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read_folders(table, folders)

    def partitions(self, table: Table) -> set[str]:
        return {_parse_partition_value(folder) for folder in self._folders(table)}

    def last_written_by(self, table: Table) -> int:
        """Return the version number of the last write to a table, or 0 if there is none."""
        return self.tables.get(table.name, {}).get("written_by", 0)

    def loaded_dates(self, table: Table) -> list[date]:
        """Return the business dates loaded into a table, in ascending order."""
        return [date.fromisoformat(day) for day in self.progress.get(table.name, [])]

    def _folders(self, table: Table) -> list[str]:
        return self.tables[table.name]["folders"] if self.has(table) else []

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.types.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        paths = [self.warehouse.folder.path(folder) for folder in folders]
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Load(Version):
    """An uncommitted version that reads its own writes. ``before`` is its base version.

    Different tables may be written from different threads.
    """

    def __init__(self, before: Version, staging: WorkFolder):
        tables, progress = copy.deepcopy((before.tables, before.progress))
        super().__init__(before.warehouse, before.number + 1, tables, progress)
        self.before = before
        self._staging = staging

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            table.name, {"fields": list(table.fields), "folders": []}
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        self.replace(table, rows, partitions=())

    def append_bulk(self, table: Table, rows: DataFrame, source_df: DataFrame) -> None:
        """Append a large batch to a partitioned table without shuffling most of its rows.

        ``source_df`` should be cheap to scan and have roughly the same partition distribution as
        ``rows``. Only the smaller partitions are rebalanced, so each task still writes few files.
        """
        partition_key = expr(f"coalesce(string({table.partitioning.expression}), '')")
        sizes = Counter(dict(source_df.groupBy(partition_key).count().collect()))
        if len(sizes) > UNGATHERED_PARTITIONS:
            is_large = partition_key.isin(
                [name for name, _ in sizes.most_common(UNGATHERED_PARTITIONS)]
            )
            self.append(table, rows.filter(~is_large))
            rows = rows.filter(is_large)
        self.replace(table, rows, partitions=(), gather=False)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        Rows that belong to other partitions are appended to those partitions.
        """
        new_folders = self._write(table, rows, gather)
        retained_folders = [
            folder
            for folder in self._folders(table)
            if partitions is not None
            and _parse_partition_value(folder) not in partitions
        ]
        self.create(table)
        self.tables[table.name].update(
            folders=retained_folders + new_folders, written_by=self.number
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this load has written to a table."""
        return self._read_folders(table, self._new_folders(table))

    def written_partitions(self, table: Table) -> set[str]:
        return {_parse_partition_value(folder) for folder in self._new_folders(table)}

    def stage(self, rows: DataFrame, *, packed: bool = False) -> DataFrame:
        """Materialize an intermediate result for the duration of the load."""
        return materialize(rows, self._staging.path(uuid.uuid4().hex), packed=packed)

    def mark_loaded(self, table: Table, days: Iterable[date]) -> None:
        loaded_dates = {*self.loaded_dates(table), *days}
        self.progress[table.name] = [day.isoformat() for day in sorted(loaded_dates)]

    def merge_folders(self) -> None:
        """Compact accumulated folders as the final step of the load. The data is unchanged."""
        for table in map(self.table_named, self.tables):
            while groups := _find_compaction_groups(self._folders(table)):
                compacted = run_concurrently(
                    self.spark, [partial(self._merge, table, g) for g in groups]
                )
                replaced = set().union(*groups)
                retained = [
                    folder for folder in self._folders(table) if folder not in replaced
                ]
                self.tables[table.name]["folders"] = retained + compacted

    def _merge(self, table: Table, folders: list[str]) -> str:
        _, source_dir, *partition = folders[0].split("/")
        name = self._new_name(table) + COMPACTED_SUFFIX * (
            source_dir.count(COMPACTED_SUFFIX) + 1
        )
        target = "/".join([name, *partition])
        writer(self._read_folders(table, folders)).parquet(
            self.warehouse.folder.path(target)
        )
        return target

    def _new_name(self, table: Table) -> str:
        return f"{table.name}/{self.number}-{uuid.uuid4().hex}"

    def _new_folders(self, table: Table) -> list[str]:
        existing_folders = set(self.before._folders(table))
        return [
            folder for folder in self._folders(table) if folder not in existing_folders
        ]

    def _write(self, table: Table, rows: DataFrame, gather: bool) -> list[str]:
        root = self.warehouse.folder
        target = self._new_name(table)
        partitioning = table.partitioning
        if partitioning is None:
            writer(rows.selectExpr(*table.columns)).parquet(root.path(target))
            return [target]
        rows = rows.selectExpr(
            *table.columns, f"{partitioning.expression} AS {partitioning.column}"
        )
        if gather and partitioning.gather:
            salt = expr(
                f"pmod(hash({', '.join(table.columns)}), {WRITERS_PER_PARTITION})"
            )
            rows = rows.withColumn("_lane", salt).hint(
                "rebalance", partitioning.column, "_lane"
            )
            rows = rows.drop("_lane")
        partitioned_writer = writer(rows).partitionBy(partitioning.column)
        partitioned_writer.parquet(
            root.path(target), compression=partitioning.compression
        )
        return [f"{target}/{name}" for name in root.names_in(target) if "=" in name]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _find_compaction_groups(folders: list[str]) -> list[list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[_parse_partition_value(folder), folder.count(COMPACTED_SUFFIX)].append(
            folder
        )
    return [group for group in groups.values() if len(group) >= FOLDERS_PER_MERGE]
