"""Test that streaming output is unaffected by arrival order, batch boundaries and failures."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardwarden.catalog import STREAMS
from cardwarden.schemas import (
    FACT_TRANSACTIONS,
    TERMINALS,
    TRANSACTION_FEED,
    Table,
    quarantine_table,
)
from cardwarden.storage.warehouse import Warehouse
from cardwarden.streaming.sessions import CARD_SESSIONS
from tests.awkward import generate_edge_case_feeds
from tests.support import create_arrow_table, to_multiset, run_definition, create_df

FEED_ROWS = generate_edge_case_feeds(seed=1)


def write_landing_file(landing_dir: Path, feed: Table, rows: list[tuple]) -> None:
    feed_dir = landing_dir / feed.name
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(feed, rows),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def test_failed_and_replayed_batches_are_committed_exactly_once(
    spark, awkward_dir, tmp_path
):
    stream = STREAMS["fact"]
    warehouse = Warehouse(spark)
    rows = FEED_ROWS[TRANSACTION_FEED.name]

    def fail_after_writing(load, batch_df):
        stream.take_batch(load, batch_df)
        raise InterruptedError

    write_landing_file(tmp_path, TRANSACTION_FEED, rows[::2])
    stream.start(warehouse, str(tmp_path)).awaitTermination()
    write_landing_file(tmp_path, TRANSACTION_FEED, rows[1::2])
    failing_stream = replace(stream, take_batch=fail_after_writing)
    with pytest.raises(StreamingQueryException):
        failing_stream.start(warehouse, str(tmp_path)).awaitTermination()
    query = stream.start(warehouse, str(tmp_path), every="1 second")
    query.processAllAvailable()
    query.stop()
    replayed_df = create_df(spark, TRANSACTION_FEED, rows[1::2]).selectExpr(
        "*", "'transaction_feed' AS feed"
    )
    stream.commit_batch(warehouse.folder.root, replayed_df, 1)

    fact_df = warehouse.read(FACT_TRANSACTIONS).drop("feed_date")
    assert to_multiset(fact_df) == to_multiset(
        run_definition("stream_transaction_fact", awkward_dir)
    )
    rejected_df = warehouse.read(quarantine_table(TRANSACTION_FEED))
    assert to_multiset(rejected_df) == to_multiset(
        run_definition("quarantine_transactions", awkward_dir)
    )


def test_snapshots_can_span_batch_boundaries(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark)
    rows = sorted(FEED_ROWS[TERMINALS.feed.name], key=lambda row: row[-1])
    for batch in (rows[:1], rows[1:3], rows[3:-2], rows[-2:]):
        write_landing_file(tmp_path, TERMINALS.feed, batch)
        STREAMS["terminals"].start(warehouse, str(tmp_path)).awaitTermination()
    STREAMS["terminals"].seal(warehouse)
    history_df = warehouse.read(TERMINALS.history).drop("feed_date")
    assert to_multiset(history_df) == to_multiset(
        run_definition("scd2_terminals", awkward_dir)
    )
