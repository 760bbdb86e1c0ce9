"""Global row numbering without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from cardwarden.storage.scratch import materialize

# Low bits of monotonically_increasing_id() that hold the row index; the rest hold the partition ID.
LOCAL_INDEX_BITS = 33


def number_rows(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add a gapless, zero-based ``number`` by ``order`` and return the result and its row count.

    Range partitions are sorted in parallel and materialized so that their local indexes survive
    executor loss. Only one count per partition is collected. Tied rows are distributed across
    ranges by source partition ID and numbered in arbitrary order.
    """
    sorted_df = (
        df.withColumn("number", spark_partition_id())
        .repartitionByRange(*order, "number")
        .sortWithinPartitions(*order)
    )
    indexed_df = materialize(
        sorted_df.withColumn("number", monotonically_increasing_id())
    )
    partition_id = shiftright("number", LOCAL_INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset_array = from_json(lit(str(offsets)), "array<long>")
    return (
        indexed_df.withColumn(
            "number", offset_array[partition_id] + col("number") % 2**LOCAL_INDEX_BITS
        ),
        offsets[-1],
    )
