"""History dimensions (SCD Type 2): every version of a key with its validity period.

A snapshot takes effect at midnight at the start of its ``feed_date``. A key that disappears gets a
tombstone (``deleted_flg`` 1) with its last values, so a key's validity periods have no gaps or
overlaps. Rows are deduplicated to one per key and snapshot before any window function runs, which
bounds each window partition by the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit

from cardwarden.functions.times import date_literal, start_of_day
from cardwarden.operators.staging import (
    select_keyed_rows,
    deduplicate_snapshots,
    precedence_sql,
)
from cardwarden.schemas import OPEN_END, Dimension


def versions_valid_at(history: DataFrame, timestamp: str) -> DataFrame:
    """Return versions valid at ``timestamp`` (``yyyy-MM-dd HH:mm:ss``), excluding tombstones."""
    as_of = lit(timestamp).cast("timestamp_ntz")
    is_valid = as_of.between(col("effective_from"), col("effective_to"))
    return history.filter("deleted_flg = 0").filter(is_valid)


def live_now(history: DataFrame) -> DataFrame:
    """Return the open versions, excluding tombstones."""
    return history.filter(f"deleted_flg = 0 AND effective_to = {OPEN_END}")


def history_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the history as it was after applying the snapshots up to ``as_of_date``, inclusive."""
    effective_to = expr(
        f"IF(effective_to >= {start_of_day(as_of_date)}, {OPEN_END}, effective_to)"
    )
    return history.filter(f"feed_date <= {date_literal(as_of_date)}").withColumn(
        "effective_to", effective_to
    )


def build_history(
    snapshots: DataFrame, dimension: Dimension, feed_dates: Sequence[date]
) -> DataFrame:
    """Build the full history from raw snapshots. ``feed_dates`` lists their dates, ascending."""
    return _build_versions(
        _observations_from_snapshots(snapshots, dimension, feed_dates), dimension
    )


def rebuild_from(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    feed_dates: Sequence[date],
) -> DataFrame:
    """Rebuild the history from the first of ``feed_dates`` onwards using ``snapshots``."""
    key = dimension.key
    start_date_sql = date_literal(feed_dates[0])
    retained = _observations_from_history(history, dimension).filter(
        f"feed_date < {start_date_sql}"
    )
    absence_markers = retained.selectExpr(key, f"{start_date_sql} AS feed_date")
    observations = _observations_from_snapshots(
        snapshots, dimension, feed_dates
    ).unionByName(absence_markers, allowMissingColumns=True)
    rebuilt = observations.groupBy(key, "feed_date").agg(expr("max(state) AS state"))
    return _build_versions(retained.unionByName(rebuilt), dimension)


def apply_snapshot(
    open_versions: DataFrame, snapshot: DataFrame, dimension: Dimension, feed_date: date
) -> DataFrame:
    """Merge the next raw snapshot into the open versions.

    Returns unchanged, closed and newly opened versions. A single aggregation pairs each open
    version with the highest-precedence snapshot row, so each side is shuffled once.
    """
    paired = group_old_and_new_by_key(open_versions, snapshot, dimension).agg(
        expr("max(old) AS old"), expr("max(new) AS new")
    )
    with_successor = paired.selectExpr(
        "*",
        f"""struct(
            IF(new IS NULL, old.state, {tracked_state_sql(dimension, "new.")}) AS state,
            IF(new IS NULL, 1, 0) AS deleted_flg,
            IF(old IS NULL, {start_of_day(dimension.first_start or feed_date)}, {start_of_day(feed_date)})
                AS effective_from,
            {date_literal(feed_date)} AS feed_date) AS successor""",
    )
    unchanged_sql = version_with_end_sql("old", OPEN_END)
    opened_sql = version_with_end_sql("successor", OPEN_END)
    closed_sql = version_with_end_sql(
        "old", f"{start_of_day(feed_date)} - INTERVAL 1 SECOND"
    )
    versions_sql = f"""CASE
        WHEN old IS NULL THEN array({opened_sql})
        WHEN old.state <=> successor.state AND old.deleted_flg = successor.deleted_flg
            THEN array({unchanged_sql})
        ELSE array({closed_sql}, {opened_sql}) END"""
    return explode_versions(with_successor, dimension, versions_sql)


def group_old_and_new_by_key(
    open_versions: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> GroupedData:
    """Group open versions (``old`` structs) and raw snapshot rows (``new`` structs) by key.

    ``max(new)`` selects the highest-precedence snapshot row.
    """
    key = dimension.key
    version_sql = f"struct({tracked_state_sql(dimension)} AS state, deleted_flg, effective_from, feed_date)"
    existing = open_versions.selectExpr(key, f"{version_sql} AS old")
    incoming = select_keyed_rows(snapshot, dimension).selectExpr(
        key, f"{precedence_sql(dimension)} AS new"
    )
    return existing.unionByName(incoming, allowMissingColumns=True).groupBy(key)


def version_with_end_sql(version_sql: str, effective_to_sql: str) -> str:
    """Return SQL that pairs a version struct (same schema as ``old``) with its ``effective_to``."""
    return f"struct({version_sql} AS version, {effective_to_sql} AS effective_to)"


def explode_versions(
    df: DataFrame, dimension: Dimension, versions_sql: str
) -> DataFrame:
    """Explode each key's ``version_with_end_sql`` pairs into history rows, dropping null versions."""
    exploded = df.selectExpr(dimension.key, f"inline({versions_sql})")
    return exploded.filter("version IS NOT NULL").selectExpr(
        dimension.key,
        "version.state.*",
        "version.deleted_flg",
        "version.effective_from",
        "effective_to",
        "version.feed_date",
    )


def insert_late_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    feed_date: date,
    next_feed_date: date,
) -> DataFrame:
    """Insert a late-arriving raw snapshot before the one already applied for ``next_feed_date``.

    No other snapshot is needed: the state at ``next_feed_date`` is derived from the history and
    restored after the late snapshot.
    """
    key = dimension.key
    late_date_sql = date_literal(feed_date)
    next_date_sql = date_literal(next_feed_date)
    existing = _observations_from_history(history, dimension)
    incoming = deduplicate_snapshots(snapshot, dimension).selectExpr(
        key, "feed_date", f"{tracked_state_sql(dimension)} AS state"
    )
    rebuilt = (
        existing.filter(f"feed_date <= {next_date_sql}")
        .unionByName(incoming)
        .groupBy(key)
        .agg(
            expr(
                f"max(state) FILTER (WHERE feed_date = {late_date_sql}) AS late_state"
            ),
            expr(
                f"max_by(state, feed_date) FILTER (WHERE feed_date <> {late_date_sql}) AS next_state"
            ),
        )
        .selectExpr(
            key,
            f"stack(2, {late_date_sql}, late_state, {next_date_sql}, next_state) AS (feed_date, state)",
        )
    )
    return _build_versions(
        existing.filter(f"feed_date <> {next_date_sql}").unionByName(rebuilt), dimension
    )


def change_feed(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version with a ``change_type`` of ``new``, ``changed`` or ``deleted``."""
    was_deleted_sql = (
        f"lag(deleted_flg, 1, 1) OVER (PARTITION BY {dimension.key} ORDER BY feed_date)"
    )
    return history.selectExpr(
        f"'{dimension.name}' AS dimension",
        "feed_date",
        f"{dimension.key} AS business_key",
        f"""CASE WHEN deleted_flg = 1 THEN 'deleted' WHEN {was_deleted_sql} = 1 THEN 'new'
            ELSE 'changed' END AS change_type""",
    )


def next_feed_date_sql(feed_dates: Sequence[date]) -> str:
    """Return SQL for the date in ``feed_dates`` after a row's ``feed_date``; null for the last."""
    gaps = [
        (feed_date, next_date)
        for feed_date, next_date in pairwise(feed_dates)
        if next_date - feed_date != timedelta(days=1)
    ]
    when_clauses = " ".join(
        f"WHEN {date_literal(feed_date)} THEN {date_literal(next_date)}"
        for feed_date, next_date in [*gaps, (max(feed_dates, default=None), None)]
    )
    return f"CASE feed_date {when_clauses} ELSE date_add(feed_date, 1) END"


def tracked_state_sql(dimension: Dimension, prefix: str = "") -> str:
    """Return SQL for a struct of the tracked columns. Struct field comparison is null-safe."""
    return f"struct({', '.join(prefix + column for column in dimension.tracked)})"


def _observations_from_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Reconstruct the observation that opened each version in ``history``."""
    state_sql = f"IF(deleted_flg = 0, {tracked_state_sql(dimension)}, NULL) AS state"
    return history.selectExpr(dimension.key, "feed_date", state_sql)


def _observations_from_snapshots(
    snapshots: DataFrame, dimension: Dimension, feed_dates: Sequence[date]
) -> DataFrame:
    """Return each key's state per snapshot, plus a null state if the next snapshot omits the key."""
    key = dimension.key
    observations = deduplicate_snapshots(snapshots, dimension).selectExpr(
        key,
        "feed_date",
        f"{tracked_state_sql(dimension)} AS state",
        f"{next_feed_date_sql(feed_dates)} AS due",
        f"lead(feed_date) OVER (PARTITION BY {key} ORDER BY feed_date) AS seen_again",
    )
    return observations.selectExpr(
        key,
        """inline(slice(
            array(struct(feed_date, state), struct(due AS feed_date, NULL AS state)),
            1, IF(due <=> seen_again, 1, 2)))""",
    )


def _build_versions(observations: DataFrame, dimension: Dimension) -> DataFrame:
    """Build versions from dated observations. A null ``state`` means the key was absent."""
    key = dimension.key
    window_sql = f"OVER (PARTITION BY {key} ORDER BY feed_date)"
    load_time_sql = "CAST(feed_date AS timestamp_ntz)"
    first_start_sql = (
        start_of_day(dimension.first_start) if dimension.first_start else load_time_sql
    )
    with_previous = observations.selectExpr("*", f"lag(state) {window_sql} AS previous")
    return with_previous.filter("NOT (state <=> previous)").selectExpr(
        key,
        *[
            f"coalesce(state, previous).{column} AS {column}"
            for column in dimension.tracked
        ],
        "IF(state IS NULL, 1, 0) AS deleted_flg",
        f"IF(lag(feed_date) {window_sql} IS NULL, {first_start_sql}, {load_time_sql}) AS effective_from",
        f"""coalesce(CAST(lead(feed_date) {window_sql} AS timestamp_ntz) - INTERVAL 1 SECOND,
            {OPEN_END}) AS effective_to""",
        "feed_date",
    )
