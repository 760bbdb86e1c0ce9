"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when

from cardwarden.operators.skew import HotKeys

# Operations with a hot key are assigned to salt buckets by hashing these columns.
NUM_SALT_BUCKETS = 256
SALT_COLUMNS = ("trans_id", "trans_date", "amt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits the skewed partitions across tasks.
    """
    first_key = join_keys if isinstance(join_keys, str) else join_keys[0]
    return force_reshuffle(
        df.join(force_reshuffle(lookup_df, first_key), join_keys, how), first_key
    )


def force_reshuffle(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, but stop joins and aggregations on ``key`` reusing their partitioning.

    AQE only optimizes a skewed join if no other operator relies on its shuffles, which rules out
    an aggregation on the key directly before or after the join. Passing the key through a
    generator makes the planner treat it as a new column, at no cost to a broadcast join.
    """
    return df.withColumn(key, expr(f"explode(array({key}))"))


def add_unmatched_parents(
    matched: DataFrame, parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Extend ``matched``, the inner join of parents and children, to their left join.

    One parent may have a large share of the children. Spark can split skewed partitions in an
    inner join, but not on the nullable side of an outer join.
    """
    unmatched = parents.join(children.select(key).distinct(), key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def salt_hot_keys(
    operations: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join to distribute hot keys across tasks.

    An operation's salt is a hash of its values, so it is deterministic across task retries.
    Lookup rows for a hot key are replicated once per salt value.
    """
    if not hot.any_in(key):
        return operations.selectExpr("*", "0 AS _salt"), lookup_df.selectExpr(
            "*", "0 AS _salt"
        )
    num_buckets = when(hot.is_hot(key), NUM_SALT_BUCKETS).otherwise(1)
    return (
        operations.withColumn("_salt", pmod(F.hash(*SALT_COLUMNS), num_buckets)),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1))),
    )


def join_operations(
    operations: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Inner join operations to a lookup table with few rows per key, salting hot keys."""
    return lookup_join(
        *salt_hot_keys(operations, lookup_df, key, hot), [key, "_salt"], "inner"
    ).drop("_salt")


def as_of_join(
    operations: DataFrame, versions: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Join each operation to the version of its key that was effective at ``trans_date``.

    The ``effective_from`` to ``effective_to`` periods are inclusive and must not overlap within
    a key. Unmatched operations are kept, with nulls in the version columns.
    """
    operations, versions = salt_hot_keys(
        operations, force_reshuffle(versions, key), key, hot
    )
    join_condition = expr(f"""{key} = _key AND _salt = _key_salt
        AND trans_date >= effective_from AND trans_date <= effective_to""")
    renamed_versions = versions.withColumnsRenamed({key: "_key", "_salt": "_key_salt"})
    joined = operations.join(renamed_versions, join_condition, "left")
    return joined.drop("_key", "_salt", "_key_salt", "effective_from", "effective_to")


def join_overlapping_versions(
    periods: DataFrame, versions: DataFrame, foreign_key: str, key: str
) -> DataFrame:
    """Join each period to the versions it overlaps, splitting it at version boundaries.

    A key's versions must cover every period that references it, so they must include tombstones.
    A period with a null or unmatched foreign key is kept intact, with nulls in the version columns.
    """
    renamed_versions = versions.withColumnsRenamed(
        {key: "_key", "effective_from": "_from", "effective_to": "_to"}
    )
    join_condition = expr(
        f"{foreign_key} = _key AND _from <= effective_to AND _to >= effective_from"
    )
    overlap_bounds = {
        "effective_from": expr("greatest(effective_from, _from)"),
        "effective_to": expr("least(effective_to, _to)"),
    }
    joined = periods.join(
        force_reshuffle(renamed_versions, "_key"), join_condition, "left"
    )
    return joined.withColumns(overlap_bounds).drop("_key", "_from", "_to")
