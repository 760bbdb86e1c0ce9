"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the document
columns. Every stage accepts nulls, empty and very long texts, duplicate rows, empty tables and
arbitrary extra columns; see the stage and operator docstrings for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardwarden.llm.corpus import read_table
from cardwarden.llm.exact_dedup import drop_exact_duplicates
from cardwarden.llm.jaccard import drop_near_duplicates
from cardwarden.llm.language import filter_known_languages, learn_profiles
from cardwarden.llm.packing import tokenize_into_pieces, pack_pieces
from cardwarden.llm.surrogates import get_surrogate_secret, replace_personal_data
from cardwarden.llm.tasks import settle


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or match no language profile learned from labelled rows.

    Documents are not filtered on their own label, so a null or wrong label does not exclude them.
    """
    return filter_known_languages(docs, learn_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, null and empty included, keeping one row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate cluster, and all blank texts."""
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. No rows are dropped."""
    masked_docs = replace_personal_data(
        docs, get_surrogate_secret(spark), spans_column=None
    )
    if "n_chars" not in docs.columns:
        return masked_docs
    return masked_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in 1024-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
