"""Fraud classifier trained on analyst review labels, with rule flags among its features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cardwarden.functions.measures import IS_REJECT, operations
from cardwarden.functions.times import start_of_day, seconds_between
from cardwarden.learning.labels import final_verdicts
from cardwarden.learning.models import DEFAULT_CUTOFF, save_and_reload
from cardwarden.operators.rules import ALL_RULES
from cardwarden.plans.star import open_star
from cardwarden.schemas import FRAUD_REVIEWS
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.scratch import materialize

# All features are available at transaction time. Nulls are imputed as 0.
FEATURES = {
    **{rule.flag: rule.flag for rule in ALL_RULES},
    "log_amount": "log1p(abs(amt))",
    "log_amount_squared": "pow(log1p(abs(amt)), 2)",
    "refused": IS_REJECT,
    "withdrawal": "oper_type = 'WITHDRAW'",
    "deposit": "oper_type = 'DEPOSIT'",
    "refund": "oper_type = 'REFUND'",
    "at_cash_machine": "terminal_type = 'ATM'",
    "online": "terminal_type = 'WEB'",
    "city_unknown": "terminal_city IS NULL",
    "owner_unknown": "client_id IS NULL",
    "at_night": "hour(trans_date) < 6",
    "in_another_city": "move_seconds IS NOT NULL",
    "after_refusal": "attempt_1.refused_amt IS NOT NULL",
    "log_idle_time": f"log1p({seconds_between('attempt_1.trans_date', 'trans_date')})",
}
REGULARISATION = 0.01
MAX_ITERATIONS = 25
SCORE_DECIMALS = 8


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on labelled transactions before ``cutoff`` and score transactions on or after it.

    If the training set has fewer than two classes, skip training and return a constant score.
    """
    flagged_df = open_star(spark, data_dir).flagged(ALL_RULES)
    labels_df = final_verdicts(Feeds(spark, data_dir).read(FRAUD_REVIEWS))
    in_scoring_period = f"trans_date >= {start_of_day(cutoff)}"
    labelled_df = build_features(flagged_df).join(labels_df, "trans_id", "left")
    examples_df = materialize(
        labelled_df.filter(f"{in_scoring_period} OR label IS NOT NULL")
    )
    training_df = materialize(examples_df.filter(f"NOT ({in_scoring_period})"))
    scoring_df = examples_df.filter(in_scoring_period)

    (fraud_rate,) = training_df.selectExpr("coalesce(avg(label), 0D)").first()
    if fraud_rate in (0, 1):
        return scoring_df.select("trans_id", "label", lit(fraud_rate).alias("score"))
    model = save_and_reload(spark, train(training_df), model_dir)
    score = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(scoring_df).select("trans_id", "label", score.alias("score"))


def build_features(flagged_df: DataFrame) -> DataFrame:
    """Build features per ``trans_id``, excluding duplicated IDs as their labels are ambiguous."""
    features_df = flagged_df.filter("trans_id IS NOT NULL").selectExpr(
        "trans_id",
        "trans_date",
        *[f"coalesce(float({sql}), 0F) AS {name}" for name, sql in FEATURES.items()],
    )
    features_by_id_df = features_df.groupBy("trans_id").agg(
        operations(),
        *[expr(f"max({name}) AS {name}") for name in ("trans_date", *FEATURES)],
    )
    return features_by_id_df.filter("operations = 1").drop("operations")


def train(training_df: DataFrame) -> PipelineModel:
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)
