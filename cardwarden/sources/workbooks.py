"""Parse Excel workbooks into rows. Files are distributed to tasks, which decode one at a time."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardwarden.sources import xlsx

ROWS_PER_BATCH = 10_000

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def workbook_records(
    files: DataFrame, columns: Sequence[str], dates: Collection[str] = ()
) -> DataFrame:
    """Parse ``file_bytes`` into one row per sheet row, with the schema of ``delimited_records``.

    A workbook that is unreadable, or whose header does not list each column exactly once, yields a
    single row with the rejection ``reason`` and does not affect other files.
    """
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "feed_date": pa.date32(),
            "cells": pa.list_(pa.string()),
            "reason": pa.string(),
        }
    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_row in zip(*batch.columns):
                path, feed_date, content = (value.as_py() for value in file_row)
                try:
                    for cells in xlsx.read_columns(content, columns, dates):
                        yield path, feed_date, cells, None
                except xlsx.InvalidWorkbookError as error:
                    yield path, feed_date, None, str(error)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_records(batches)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    decoded_df = (
        files.select("file_path", "feed_date", "file_bytes")
        .hint("rebalance", "file_path")
        .mapInArrow(
            decode_batches,
            "file_path string, feed_date date, cells array<string>, reason string",
        )
    )
    return decoded_df.selectExpr(
        "file_path",
        "feed_date",
        "array_join(cells, ';', '') AS line",
        *[f"cells[{i}] AS {column}" for i, column in enumerate(columns)],
        "reason",
    )
