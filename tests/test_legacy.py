"""Compare the legacy loader replays with row-by-row reference implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from cardwarden.definitions import build_definition_sql
from cardwarden.legacy import stored_history
from cardwarden.legacy.daily import daily_run_as_written
from cardwarden.legacy.loads import compare_history_versions, scd2_clients_as_written
from cardwarden.schemas import (
    CLIENTS,
    DIMENSIONS,
    LEGACY_CARD_HISTORY,
    Dimension,
    Table,
)
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.warehouse import Warehouse
from tests.support import (
    FAR_FUTURE_TIMESTAMP,
    create_arrow_table,
    to_multiset,
    connect_duckdb,
    run_definition,
)

LEGACY_RULES = ["passport", "account", "city", "probing"]


def build_legacy_history(connection, dimension: Dimension) -> list[tuple]:
    columns = ", ".join(["feed_date", dimension.key, *dimension.tracked])
    staged_sql = build_definition_sql(f"staged_{dimension.name}")
    rows = connection.execute(f"SELECT {columns} FROM ({staged_sql})").fetchall()
    days = connection.execute(
        f"SELECT DISTINCT feed_date FROM {dimension.feed.name}"
    ).fetchall()
    history: list[list] = []
    for (day,) in sorted(days):
        effective_from = datetime.fromisoformat(dimension.first_start or str(day))
        snapshot = {key: values for feed_date, key, *values in rows if feed_date == day}
        active = {
            row[0]: row[1:-3]
            for row in history
            if row[-3] == 0 and row[-1] == FAR_FUTURE_TIMESTAMP
        }
        for key in snapshot.keys() | active.keys():
            old, new = active.get(key), snapshot.get(key)
            if (
                old
                and new
                and all(None in pair or pair[0] == pair[1] for pair in zip(old, new))
            ):
                continue
            for row in history:
                if old and row[0] == key and row[-1] == FAR_FUTURE_TIMESTAMP:
                    row[-1] = datetime.fromisoformat(str(day)) - timedelta(seconds=1)
            history.append(
                [
                    key,
                    *(new or old),
                    0 if new else 1,
                    effective_from,
                    FAR_FUTURE_TIMESTAMP,
                ]
            )
    return [tuple(row) for row in history]


def run_legacy_rules(folder: str, day: date) -> list[tuple]:
    connection = connect_duckdb(folder, delivered=f"feed_date <= '{day}'")
    for dimension in DIMENSIONS:
        table = Table(f"scd2_{dimension.name}", dimension.history.fields[:-1])
        connection.register(
            table.name,
            create_arrow_table(table, build_legacy_history(connection, dimension)),
        )
    views = {
        "load_transaction_fact": build_definition_sql("fact_append_as_written"),
        "current_people": f"""SELECT client_id, passport_valid_to, passport_num AS passport,
                last_name || ' ' || first_name || ' ' || patronymic AS fio, phone
            FROM ({build_definition_sql("staged_clients")})
            WHERE feed_date = (SELECT max(feed_date) FROM client_snapshots)""",
    }
    for name, sql in views.items():
        connection.execute(f"CREATE VIEW {name} AS {sql}")
    existing_views = [*views, *(f"scd2_{dimension.name}" for dimension in DIMENSIONS)]
    rule_queries = [
        build_definition_sql(f"detect_{rule}_as_written", existing_views)
        for rule in LEGACY_RULES
    ]
    return [
        row[-5:] for sql in rule_queries for row in connection.execute(sql).fetchall()
    ]


def test_legacy_client_history_matches_reference(spark, awkward_dir, small_dir):
    for folder in (awkward_dir, small_dir):
        expected = build_legacy_history(connect_duckdb(folder), CLIENTS)
        assert to_multiset(scd2_clients_as_written(spark, folder)) == to_multiset(
            expected
        )


def test_history_comparison_reports_open_tombstones_and_stale_values(
    spark, awkward_dir
):
    expected = []
    for dimension in DIMENSIONS:
        correct_history = run_definition(f"scd2_{dimension.name}", awkward_dir)
        current_by_key = {
            row[0]: row[:-2]
            for row in correct_history
            if row[-3] == 0 and row[-1] == FAR_FUTURE_TIMESTAMP
        }
        expected += [
            (dimension.name, row[0], "open_tombstone" if row[-3] else "stale_values")
            for row in build_legacy_history(connect_duckdb(awkward_dir), dimension)
            if row[-1] == FAR_FUTURE_TIMESTAMP
            and row[0] in current_by_key
            and row[:-2] != current_by_key[row[0]]
        ]
    assert {issue for _, _, issue in expected} == {"open_tombstone", "stale_values"}
    assert to_multiset(compare_history_versions(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_legacy_daily_run_matches_reference(harsh_spark, awkward_dir):
    expected: list[tuple] = []
    for (day,) in sorted(run_definition("run_days", awkward_dir)):
        reported_keys = {row[:4] for row in expected if None not in row[:4]}
        expected += [
            (*row, day)
            for row in run_legacy_rules(awkward_dir, day)
            if row[:4] not in reported_keys
        ]
    assert {row[4] for row in expected} == {"1", "2", "3", "4"}
    assert to_multiset(daily_run_as_written(harsh_spark, awkward_dir)) == to_multiset(
        expected
    )


def test_snapshot_merge_is_idempotent(spark, awkward_dir, tmp_path):
    merge = stored_history.merge_into_stored_history
    first, second = (
        to_multiset(merge(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second


def test_history_repair_reconciles_row_counts_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    repaired_df = stored_history.repair_history_periods(
        spark, awkward_dir, str(tmp_path)
    )
    discarded = (
        Warehouse(spark, str(tmp_path))
        .read(stored_history.DISCARDED_VERSIONS)
        .collect()
    )
    input_count = Feeds(spark, awkward_dir).read(LEGACY_CARD_HISTORY).count()
    assert repaired_df.count() + sum(row.copies for row in discarded) == input_count
    assert to_multiset(stored_history.repair_history(repaired_df)) == to_multiset(
        repaired_df
    )
    assert {
        row.issue for row in stored_history.find_history_issues(repaired_df).collect()
    } == {"none_open"}
