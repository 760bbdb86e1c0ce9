"""Helpers for running Arrow batch functions in Spark and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.llm.arrays import lengths_to_offsets, find_run_offsets
from cardwarden.llm.workers import configure_memory_pool, release_unused_memory
from cardwarden.storage.files import WorkFolder
from cardwarden.storage.scratch import materialize, get_intermediate_folder

# Approximate bytes of text a task processes at a time. A single longer text is not split.
SLICE_BYTES = 3 << 20

# Set to SLICE_BYTES unless the session overrides it, because Spark buffers several batches.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Result columns in schema order, each as a list, a NumPy array or an Arrow array.
Columns = Iterable
PersistFn = Callable[[DataFrame], DataFrame]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches, producing batches that match ``schema``."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_memory_pool()
        yield from map(build_batch, work(batches))
        release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to batch slices bounded by the byte size of their ``text`` column."""
    return map_batches(
        rows,
        lambda batches: (
            work(batch[row_slice])
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"])
        ),
        schema,
    )


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group. The caller is responsible for bounding group sizes."""
    build_batch = _make_batch_builder(groups.session, schema)
    return groups.applyInArrow(lambda group: pa.table(build_batch(work(group))), schema)


def make_struct_udf(
    spark: SparkSession, work: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Wrap ``work`` in a vectorised Arrow UDF that returns one ``schema`` struct per value."""
    build_batch = _make_batch_builder(spark, schema)

    def compute_structs(values: pa.Array) -> pa.Array:
        return build_batch(work(values)).to_struct_array()

    return arrow_udf(compute_structs, schema)


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(rows, path)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like ``settle`` whose output is deleted when the context exits."""
    with WorkFolder(spark, get_intermediate_folder(spark).root) as folder:
        table_ids = count()
        yield lambda rows: settle(rows, folder.path(str(next(table_ids))))


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_offsets = find_run_offsets(
        lengths_to_offsets(byte_lengths)[:-1] // SLICE_BYTES
    )
    return (slice(start, end) for start, end in pairwise(slice_offsets.tolist()))


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark.sparkContext, get_intermediate_folder(spark))
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY, spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(
                list(columns) or [[]] * len(arrow_schema),
                arrow_schema.types,
                strict=True,
            )
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


@cache
def _ship_package(context: SparkContext, folder: WorkFolder) -> None:
    """Distribute this package to executors, so it only needs to be installed on the driver."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_name = f"{package_dir.name}-{Path(folder.root).name}.zip"
    folder.publish(archive_name, buffer.getvalue())
    context.addPyFile(folder.uri(archive_name))
