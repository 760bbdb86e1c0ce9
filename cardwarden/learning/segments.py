"""Cluster cards by behaviour so that alert thresholds can be set per segment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardwarden.functions.measures import IS_REJECT
from cardwarden.learning.models import save_and_reload
from cardwarden.operators.numbering import number_rows
from cardwarden.plans.star import open_star
from cardwarden.session import run_concurrently
from cardwarden.storage.scratch import materialize

BEHAVIOUR_FEATURES = {
    "activity": "ln(count(*))",
    "amount_level": "avg(log1p(abs(amt)))",
    "reject_share": f"count_if({IS_REJECT}) / count(*)",
}
NUM_SEGMENTS = 5
SEED = 17
LLOYD_ITERATIONS = 3

Centroids = Sequence[Sequence[float]]


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a five-cluster k-means model, then assign each card to a segment.

    If all cards have identical features, skip training and assign them to segment 0.
    """
    features_df = materialize(
        build_behaviour_features(open_star(spark, data_dir).operations())
    )
    (has_variance,) = features_df.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in BEHAVIOUR_FEATURES)
    ).first()
    if not has_variance:
        return features_df.withColumn("segment", lit(0))
    model = save_and_reload(spark, fit_segments(features_df), model_dir)
    return model.transform(features_df).select(*features_df.columns, "segment")


def build_behaviour_features(transactions_df: DataFrame) -> DataFrame:
    """Compute the log transaction count, mean log amount and rejection rate for each card."""
    by_card = transactions_df.filter("card_num IS NOT NULL").groupBy("card_num")
    return by_card.agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in BEHAVIOUR_FEATURES.items()]
    )


def fit_segments(features_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that standardises and clusters any ``build_behaviour_features`` output.

    K-means can converge to a local optimum worse than a single-feature quantile split. Compare it
    with each split, then refine the best with Lloyd iterations, which never increase the cost.
    """
    stats_exprs = [
        f"array(avg({name}), stddev_pop({name}), max({name}) - min({name}))"
        for name in BEHAVIOUR_FEATURES
    ]
    scaled_sql = ", ".join(
        f"({name} - {mean!r}D) / {stddev!r}D" if value_range else "0D"
        for name, (mean, stddev, value_range) in zip(
            BEHAVIOUR_FEATURES, features_df.selectExpr(*stats_exprs).first()
        )
    )
    scaler = SQLTransformer(
        statement=f"SELECT *, array({scaled_sql}) AS features FROM __THIS__"
    )
    points = scaler.transform(features_df)

    initialisers = [
        partial(_fit_kmeans, points),
        *(partial(_split_by_quantile, points, name) for name in BEHAVIOUR_FEATURES),
    ]
    _, centroids = min(run_concurrently(features_df.sparkSession, initialisers))
    for _ in range(LLOYD_ITERATIONS):
        _, centroids = _compute_cost_and_centroids(
            _build_segment_assigner(centroids).transform(points)
        )
    return PipelineModel([scaler, _build_segment_assigner(centroids)])


def _fit_kmeans(points: DataFrame) -> tuple[float, Centroids]:
    vectors_df = points.withColumn("vector", array_to_vector("features"))
    kmeans = KMeans(
        k=NUM_SEGMENTS, seed=SEED, featuresCol="vector", predictionCol="segment"
    )
    return _compute_cost_and_centroids(kmeans.fit(vectors_df).transform(vectors_df))


def _split_by_quantile(points: DataFrame, feature: str) -> tuple[float, Centroids]:
    """Split cards into quantile bins by ``feature``, adding any remainder to the first bins."""
    ranked_df, row_count = number_rows(points, [feature, "card_num"])
    bin_size, remainder = divmod(row_count, NUM_SEGMENTS)
    boundary_exprs = [
        f"int(number >= {n * bin_size + min(n, remainder)})"
        for n in range(1, NUM_SEGMENTS)
    ]
    return _compute_cost_and_centroids(
        ranked_df.withColumn("segment", F.expr(" + ".join(boundary_exprs)))
    )


def _compute_cost_and_centroids(assignments_df: DataFrame) -> tuple[float, Centroids]:
    """Return the within-cluster sum of squares and the sorted centroids."""
    feature_exprs = [f"features[{i}]" for i in range(len(BEHAVIOUR_FEATURES))]
    cost_sql = f"count(*) * ({' + '.join(f'var_pop({expr})' for expr in feature_exprs)}) AS cost"
    centroid_sql = (
        f"array({', '.join(f'avg({expr})' for expr in feature_exprs)}) AS centre"
    )
    segment_stats = (
        assignments_df.groupBy("segment")
        .agg(F.expr(cost_sql), F.expr(centroid_sql))
        .collect()
    )
    return sum(row.cost for row in segment_stats), sorted(
        row.centre for row in segment_stats
    )


def _build_segment_assigner(centroids: Centroids) -> SQLTransformer:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(features[{i}] - {coordinate!r}D, 2)"
            for i, coordinate in enumerate(centroid)
        )

    candidates_sql = ", ".join(
        f"struct({squared_distance_sql(centroid)} AS distance, {segment_id} AS segment)"
        for segment_id, centroid in enumerate(centroids)
    )
    return SQLTransformer(
        statement=f"SELECT *, array_min(array({candidates_sql})).segment AS segment FROM __THIS__"
    )
