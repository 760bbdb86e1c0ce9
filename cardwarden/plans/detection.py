"""Standalone reports that apply each fraud rule to all data in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.rules import (
    ACCOUNT_RULE,
    CITY_RULE,
    PASSPORT_RULE,
    PROBING_RULE,
)
from cardwarden.plans.star import open_star
from cardwarden.schemas import OPERATION_KEY


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with point-in-time account, client and terminal attributes.

    The joins never drop or duplicate transactions: a lookup with no active version yields nulls.
    """
    return (
        open_star(spark, data_dir)
        .enriched()
        .select(
            *OPERATION_KEY,
            "account_num",
            "valid_to",
            "client_id",
            "passport",
            "passport_valid_to",
            "fio",
            "phone",
            "terminal_type",
            "terminal_city",
        )
    )


def detect_passport_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: flag transactions made with a passport that was expired or blacklisted that day."""
    return open_star(spark, data_dir).findings([PASSPORT_RULE])


def detect_account_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: flag transactions made under an expired contract, even if it was renewed later."""
    return open_star(spark, data_dir).findings([ACCOUNT_RULE])


def detect_city_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: flag transactions within an hour after the same card was used in another city."""
    return open_star(spark, data_dir).findings([CITY_RULE])


def detect_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: flag approvals after three declines with decreasing amounts within 20 minutes."""
    return open_star(spark, data_dir).findings([PROBING_RULE])
