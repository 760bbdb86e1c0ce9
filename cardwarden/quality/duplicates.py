"""Detect duplicate client registrations, which can be used to evade the passport blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.current import build_current_dimension
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.similarity import find_similar_pairs
from cardwarden.schemas import CLIENTS
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.scratch import materialize

# Names are compared in lower case and without spaces; a null patronymic is skipped.
NORMALIZED_NAME = (
    "replace(lower(concat_ws('', last_name, first_name, patronymic)), ' ', '')"
)


def duplicate_client_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client pairs with the same date of birth and names within an edit distance of two."""
    return find_similar_clients(
        build_current_dimension(Feeds(spark, data_dir).read(CLIENTS.feed), CLIENTS)
    )


def find_similar_clients(clients: DataFrame) -> DataFrame:
    """Find likely duplicate pairs in the current client dimension.

    Distinct names are fuzzy-matched first and then joined back to clients, so the cost scales with
    the number of similar pairs even when many clients share a placeholder birth date.
    """
    normalized_df = materialize(
        clients.dropna(subset=["date_of_birth", "last_name", "first_name"]).selectExpr(
            "date_of_birth", f"{NORMALIZED_NAME} AS name", "client_id", "passport_num"
        )
    )
    name_counts = normalized_df.groupBy("date_of_birth", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    name_pairs = find_similar_pairs(
        name_counts.drop("count"), "date_of_birth", "name"
    ).unionByName(exact_matches)
    left_clients = normalized_df.toDF(
        "date_of_birth", "text_a", "one_id", "one_passport"
    )
    right_clients = normalized_df.toDF(
        "date_of_birth", "text_b", "other_id", "other_passport"
    )
    left_matches = lookup_join(
        left_clients, name_pairs, ["date_of_birth", "text_a"], "inner"
    )
    client_pairs = left_matches.join(right_clients, ["date_of_birth", "text_b"])
    return client_pairs.filter("distance > 0 OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS client_a",
        "greatest(one_id, other_id) AS client_b",
        "distance",
        "(one_passport = other_passport) IS TRUE AS same_passport",
    )
