"""Unsupervised anomaly detection on card transaction sequences.

Each transaction is discretised into a ``step``: its type and result, the time since the card's
previous transaction, any city change, and the amount's magnitude. A first-order Markov model counts
transitions to each step from its ``context``, the previous transaction's type and result.
There are at most 960 steps and 16 contexts for any input, so the model can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from cardwarden.functions.times import seconds_between
from cardwarden.operators.rules import OPERATION_ORDER
from cardwarden.operators.sequences import Neighbour, with_neighbours
from cardwarden.operators.skew import HotKeys
from cardwarden.plans.star import open_star
from cardwarden.schemas import Table
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Warehouse

SEQUENCE_MODEL = Table(
    "MDL_CARD_SEQUENCES",
    ("context string", "step string", "score double", "score_rank bigint"),
)

ACTION_EXPR = """concat_ws(' ',
    IF(oper_type IN ('PAYMENT', 'WITHDRAW', 'DEPOSIT', 'REFUND'), oper_type, 'OTHER'),
    IF(oper_result IN ('SUCCESS', 'REJECT'), oper_result, 'OTHER'))"""
TIME_GAP_EXPR = """CASE WHEN gap <= 300 THEN 'within minutes' WHEN gap <= 3600 THEN 'within the hour'
    WHEN gap IS NOT NULL THEN 'later' END"""
CITY_CHANGE_EXPR = (
    "IF(previous.terminal_city <> terminal_city, 'in another city', NULL)"
)
AMOUNT_MAGNITUDE_EXPR = "concat(int(log10(greatest(abs(amt), 1))) + 1, '-digit amount')"

# Pseudocount that smooths sparse contexts towards the overall step frequencies.
SMOOTHING = 50


def unusual_sequence_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank card transactions by how unlikely each is given the card's previous transaction.

    ``score`` is the surprisal in bits, and ``score_rank`` is 1 for the most anomalous transactions.
    ``context`` and ``step`` are human-readable descriptions of the scored transition.
    """
    star = open_star(spark, data_dir)
    transitions_df = materialize(build_card_transitions(star.located(), star.hot()))
    with Warehouse(spark, warehouse_dir).load() as load:
        load.replace(SEQUENCE_MODEL, fit_transitions(transitions_df))
    scored_df = transitions_df.join(
        broadcast(load.read(SEQUENCE_MODEL)), ["context", "step"]
    )
    return scored_df.select(*transitions_df.columns, "score", "score_rank")


def build_card_transitions(transactions_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Derive ``context`` and ``step`` for each transaction with a non-null card number."""
    events_df = transactions_df.filter("card_num IS NOT NULL").selectExpr(
        "*", f"struct({ACTION_EXPR} AS action, trans_date, terminal_city) AS event"
    )
    lag_columns = {"previous": Neighbour("event", -1)}
    lagged_df = with_neighbours(
        events_df, "card_num", OPERATION_ORDER, lag_columns, hot
    ).selectExpr("*", f"{seconds_between('previous.trans_date', 'trans_date')} AS gap")
    return lagged_df.selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        "coalesce(previous.action, 'FIRST USE') AS context",
        f"concat_ws(', ', event.action, {TIME_GAP_EXPR}, {CITY_CHANGE_EXPR}, {AMOUNT_MAGNITUDE_EXPR}) AS step",
    )


def fit_transitions(transitions_df: DataFrame) -> DataFrame:
    """Compute each observed transition's surprisal and the rank shared by its transactions.

    Window functions run only on the bounded table of transition counts, never on transactions.
    """
    prior_sql = "sum(count) OVER (PARTITION BY step) / sum(count) OVER ()"
    context_count_sql = "sum(count) OVER (PARTITION BY context)"
    probability_sql = (
        f"(count + {SMOOTHING} * {prior_sql}) / ({context_count_sql} + {SMOOTHING})"
    )
    counts_df = transitions_df.groupBy("context", "step").count()
    scored_df = counts_df.withColumn("score", expr(f"-log2({probability_sql})"))
    higher_score_count_sql = (
        "sum(count) OVER (ORDER BY score DESC) - sum(count) OVER (PARTITION BY score)"
    )
    return scored_df.selectExpr(
        "context", "step", "score", f"{higher_score_count_sql} + 1 AS score_rank"
    )
