from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cardwarden.catalog import JOBS
from cardwarden.cli import main
from cardwarden.schemas import TERMINALS, TRANSACTION_FEED
from tests.support import (
    create_arrow_table,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)

TRANSACTIONS = [
    make_transaction("1", "2024-02-28 10:00:00"),
    make_transaction("2", "2024-02-28 10:30:00", terminal="south"),
]


@pytest.fixture
def feeds(spark, tmp_path) -> str:
    return write_feeds(
        tmp_path / "feeds", transaction_feed=TRANSACTIONS, **make_single_client_feeds()
    )


@pytest.mark.parametrize(
    "command", [["run"], ["run", "--date", "28.02.2024"], ["backfill"]]
)
def test_show_prints_report_after_load(feeds, tmp_path, capsys, command):
    warehouse_dir = str(tmp_path / "warehouse")
    assert main([*command, feeds, warehouse_dir]) == 0
    assert main(["show", warehouse_dir, "REP_FRAUD"]) == 0
    stdout = capsys.readouterr().out
    assert "REP_FRAUD: 1 rows" in stdout and "2024-02-28 10:30:00" in stdout


def test_job_writes_full_result(feeds, tmp_path):
    assert (
        main(["job", "multi_city_cards", feeds, "--output", str(tmp_path / "cards")])
        == 0
    )
    assert pq.read_table(tmp_path / "cards")["cities"].to_pylist() == [2]


def test_stream_processes_available_data_and_exits(feeds, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    (landing_dir / "transaction_feed").mkdir(parents=True)
    pq.write_table(
        create_arrow_table(TRANSACTION_FEED, TRANSACTIONS),
        landing_dir / "transaction_feed/a.parquet",
    )
    assert main(["stream", "city", str(landing_dir), warehouse_dir]) == 1
    assert (
        main(["stream", "city", str(landing_dir), warehouse_dir, "--feeds", feeds]) == 0
    )
    assert main(["show", warehouse_dir, "ALR_CITY_FRAUD"]) == 0
    assert "Southtown" in capsys.readouterr().out


def test_seal_flag_applies_latest_snapshot(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    (landing_dir / TERMINALS.feed.name).mkdir(parents=True)
    snapshot = create_arrow_table(
        TERMINALS.feed, make_single_client_feeds()[TERMINALS.feed.name]
    )
    pq.write_table(snapshot, landing_dir / TERMINALS.feed.name / "a.parquet")
    assert main(["stream", "terminals", str(landing_dir), warehouse_dir, "--seal"]) == 0
    assert main(["show", warehouse_dir, TERMINALS.history.name]) == 0
    assert "3 rows" in capsys.readouterr().out


def test_user_errors_print_message_and_exit_nonzero(feeds, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["run", feeds, warehouse_dir, "--date", "29.02.2024"]) == 1
    assert main(["show", warehouse_dir]) == 1
    with pytest.raises(SystemExit):
        main(["run", feeds, warehouse_dir, "--date", "30.02.2024"])
    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in ("no delivery of", "no warehouse", "not a real date")
    )


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
