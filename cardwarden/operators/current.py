"""Current dimensions (SCD Type 1): one row per key with its latest values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.times import date_literal
from cardwarden.operators.history import tracked_state_sql
from cardwarden.operators.staging import select_keyed_rows, precedence_sql
from cardwarden.schemas import Dimension


def build_current_dimension(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 1 dimension from raw snapshots."""
    return _latest_per_key(_with_last_seen(snapshots, dimension), dimension)


def upsert(
    current: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    last_snapshot_date: date | None = None,
) -> DataFrame:
    """Upsert raw snapshots into the current dimension, retaining keys that are absent from them.

    A snapshot older than a key's ``last_seen`` does not update that key. If ``last_snapshot_date``
    (the date of the last stored snapshot) is given, ``is_steady`` flags keys that were in that
    snapshot and were delivered again with the same tracked values.
    """
    return _latest_per_key(
        current.unionByName(_with_last_seen(snapshots, dimension)),
        dimension,
        last_snapshot_date,
    )


def _with_last_seen(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    return select_keyed_rows(snapshots, dimension).withColumnRenamed(
        "feed_date", "last_seen"
    )


def _latest_per_key(
    df: DataFrame, dimension: Dimension, last_snapshot_date: date | None = None
) -> DataFrame:
    date_sql = date_literal(last_snapshot_date)
    latest = df.groupBy(dimension.key).agg(
        expr(
            f"max(struct(last_seen, {precedence_sql(dimension)} AS winner)) AS latest"
        ),
        expr(
            f"max(IF(last_seen = {date_sql}, {tracked_state_sql(dimension)}, NULL)) AS earlier"
        ),
    )
    columns = [
        *(f"latest.winner.{column}" for column in dimension.attributes),
        "latest.last_seen",
    ]
    if last_snapshot_date:
        state_sql = tracked_state_sql(dimension, "latest.winner.")
        columns.append(
            f"latest.last_seen > {date_sql} AND earlier <=> {state_sql} AS is_steady"
        )
    return latest.selectExpr(dimension.key, *columns)
