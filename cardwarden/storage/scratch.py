"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cardwarden.storage.files import WorkFolder

# Spark assigns files to tasks by size plus a fixed open cost. Capping the rows per file keeps a
# task from reading more highly compressed rows than it can aggregate in memory.
ROWS_PER_COMPACTED_FILE = 100_000

# A function that persists an intermediate result: ``materialize``, or ``stage`` of an open load.
Materializer = Callable[..., DataFrame]

_intermediate_folders: dict[str, WorkFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwarden-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the process exits."""
    return get_intermediate_folder(spark).path(f"{prefix}-{uuid.uuid4().hex}")


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker, which this project does not use."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def packed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for staging full deliveries, which are large and never broadcast."""
    return writer(rows).options(
        compression="zstd", maxRecordsPerFile=ROWS_PER_COMPACTED_FILE
    )


def materialize(
    rows: DataFrame, path: str | None = None, *, packed: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner accurate size statistics for choosing
    broadcast joins. If no ``path`` is given, the files are deleted when the process
    exits.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    (packed_writer if packed else writer)(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_intermediate_folder(spark: SparkSession) -> WorkFolder:
    """Return the folder for this process's intermediate results, which is deleted on exit."""
    parent = f"{get_checkpoint_dir(spark)}/cardwarden/steps"
    return _intermediate_folders.setdefault(parent, WorkFolder(spark, parent))


@atexit.register
def _remove_intermediate_folders() -> None:
    """Delete this process's intermediate results, unless the Spark JVM has already shut down."""
    for folder in _intermediate_folders.values():
        with suppress(Py4JError, ConnectionError):
            folder.remove()
