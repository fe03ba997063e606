"""Clustering of items by behaviour, so that each cluster can have its own alert rule."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.plans.ledger import IS_REJECTED, decide
from shelfwatch.sources.scratch import materialize

_FEATURE_EXPRS = ("ln(txn_count)", "add_share", "rejected_share")


def aggregate_item_behavior(transactions: DataFrame) -> DataFrame:
    """Compute each item's transaction count and its shares of additions and rejections."""
    return (
        decide(transactions)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.expr("count_if(request_type = 'ADD') / count(*) as add_share"),
            F.expr(f"count_if({IS_REJECTED}) / count(*) as rejected_share"),
        )
    )


def cluster_items(
    behavior: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of several k-means runs on standardised features.

    Most items have few transactions, so many have identical feature vectors. Training runs on the
    distinct vectors, weighted by item count.
    """
    scaled = _with_scaled_features(materialize(behavior))
    points = materialize(scaled.groupBy("point").agg(F.count("*").alias("weight")))
    if len(points.take(2)) < 2:
        return scaled.drop("point").withColumn("cluster_id", F.lit(0))

    feature_vector = array_to_vector(F.col("point"))
    training = points.withColumn("point", feature_vector)
    kmeans = KMeans(
        k=num_clusters,
        featuresCol="point",
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=100,
        tol=1e-3,
    )
    models = run_concurrently(
        behavior.sparkSession,
        *(
            lambda seed=seed: kmeans.copy({kmeans.seed: seed}).fit(training)
            for seed in range(num_runs)
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled.withColumn("point", feature_vector)).drop(
        "point"
    )


def _with_scaled_features(behavior: DataFrame) -> DataFrame:
    """Add ``point``, an array of feature z-scores, with 0 for constant features."""
    moments = behavior.selectExpr(
        *(
            f"array(avg({e}), if(min({e}) < max({e}), stddev_pop({e}), 0))"
            for e in _FEATURE_EXPRS
        )
    ).first()
    z_scores = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, moments)
    ]
    return behavior.withColumn("point", F.array(*z_scores))
