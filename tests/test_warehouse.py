from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest

from cardwarden.schemas import Table, by_event_day
from cardwarden.storage import warehouse as storage
from cardwarden.storage.scratch import materialize, get_checkpoint_dir
from cardwarden.storage.warehouse import STAGING_DIR, Warehouse
from tests.support import DAY_1, to_multiset, create_df

EVENTS = Table("EVENTS", ("name string", "at timestamp_ntz"), by_event_day("at"))
MONDAY = datetime(2024, 3, 4, 10)
TUESDAY = datetime(2024, 3, 5, 10)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.load() as load:
        load.append(EVENTS, create_df(spark, EVENTS, [("a", MONDAY), (None, TUESDAY)]))
    return warehouse


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Warehouse(spark, str(tmp_path)).read(EVENTS)
    assert df.dtypes == list(EVENTS.types.items())
    assert df.isEmpty()


def test_failed_load_is_isolated_and_rolled_back(spark, warehouse, tmp_path):
    before = to_multiset(warehouse.read(EVENTS))
    with pytest.raises(InterruptedError), warehouse.load() as load:
        load.replace(EVENTS, load.stage(create_df(spark, EVENTS, [("b", MONDAY)])))
        load.mark_loaded(EVENTS, [DAY_1])
        assert to_multiset(load.read(EVENTS)) == to_multiset([("b", MONDAY)])
        assert to_multiset(warehouse.read(EVENTS)) == before
        raise InterruptedError
    assert to_multiset(warehouse.read(EVENTS)) == before
    assert warehouse.latest().loaded_dates(EVENTS) == []
    assert not list((tmp_path / STAGING_DIR).iterdir())


def test_partition_overwrite_preserves_other_partitions_and_earlier_versions(
    spark, warehouse
):
    with warehouse.load() as load:
        load.replace(
            EVENTS,
            create_df(spark, EVENTS, [("b", MONDAY), ("c", TUESDAY)]),
            {"2024-03-04"},
        )
    old_version, new_version = warehouse.versions()
    assert to_multiset(old_version.read(EVENTS)) == to_multiset(
        [("a", MONDAY), (None, TUESDAY)]
    )
    assert to_multiset(new_version.read(EVENTS)) == to_multiset(
        [("b", MONDAY), ("c", TUESDAY), (None, TUESDAY)]
    )
    assert to_multiset(new_version.read(EVENTS, {"2024-03-04"})) == to_multiset(
        [("b", MONDAY)]
    )


def test_compaction_limits_directory_count_over_many_loads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "FOLDERS_PER_MERGE", 3)
    rows = [(str(i), MONDAY) for i in range(17)]
    for row in rows:
        with warehouse.load() as load:
            load.append(EVENTS, create_df(spark, EVENTS, [row]))
    assert len(warehouse.latest().tables[EVENTS.name]["folders"]) == 3
    assert to_multiset(warehouse.latest().read(EVENTS, {"2024-03-04"})) == to_multiset(
        [("a", MONDAY), *rows]
    )
    assert warehouse.versions()[1].read(EVENTS).count() == 3


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.load() as slower_load:
        slower_load.replace(EVENTS, create_df(spark, EVENTS, [("slower", MONDAY)]))
        with warehouse.load() as faster_load:
            faster_load.replace(EVENTS, create_df(spark, EVENTS, [("faster", MONDAY)]))
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([("faster", MONDAY)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
