"""Streaming load of the transaction fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.plans.steps import take_transactions
from cardwarden.schemas import FACT_TRANSACTIONS, OPERATION_KEY, TRANSACTION_FEED
from cardwarden.streaming.replay import replay
from cardwarden.streaming.runner import Stream

FACT_STREAM = Stream((TRANSACTION_FEED,), take_transactions)


def stream_transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction feed into a fact table that stores each transaction exactly once."""
    return (
        replay(spark, data_dir, FACT_STREAM)
        .read(FACT_TRANSACTIONS)
        .select(*OPERATION_KEY)
    )
