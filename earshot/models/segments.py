"""Behavioural segmentation of listeners using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from earshot.runtime import run_concurrently, materialize
from earshot.transforms.events import is_complete, is_listen

Centroids = list[list[float]]


def listener_segments(
    events: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster listeners by listen count, distinct episodes and completion share; ``segment`` 0 is the least active.

    Both counts are log-transformed, and all three features are standardised. K-means runs on the distinct points,
    weighted by user count, and the best fit across ``restarts`` runs is used.
    """
    listeners = materialize(
        events.filter(is_listen())
        .groupBy("user_id")
        .agg(
            count("*").alias("listen_events"),
            count_distinct("episode_id").alias("episodes"),
            (count_if(is_complete()) / count("*")).alias("complete_share"),
        )
    )
    point = _standardise_features(
        listeners, [log1p("listen_events"), log1p("episodes"), col("complete_share")]
    )
    with_features = listeners.withColumn("point", point)
    # K-means samples by row position, so sort to keep results deterministic.
    points = materialize(
        with_features.groupBy("point")
        .agg(count("*").alias("users"))
        .sortWithinPartitions("point")
    )

    centroids = [row.point for row in points.take(num_segments + 1)]
    if len(centroids) > num_segments:
        runs = [
            partial(_fit_k_means, points, num_segments, seed)
            for seed in range(restarts)
        ]
        _, _, centroids = min(run_concurrently(events.sparkSession, runs))
    return with_features.withColumn(
        "segment", _nearest_centroid(col("point"), sorted(centroids))
    ).drop("point")


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to mean 0 and variance 1 over ``df``. Constant features become 0."""
    stats = df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    return array(
        [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        ]
    )


def _fit_k_means(points: DataFrame, k: int, seed: int) -> tuple[int, float, Centroids]:
    """Fit k-means once and return the number of empty clusters, the within-cluster sum of squares and the centroids."""
    vectors = points.select(array_to_vector(col("point")).alias("features"), "users")
    model = KMeans(k=k, weightCol="users", seed=seed, maxIter=100, tol=0.005).fit(
        vectors
    )
    num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return (
        k - num_nonempty,
        model.summary.trainingCost,
        [centroid.tolist() for centroid in model.clusterCenters()],
    )


def _nearest_centroid(point: Column, centroids: Centroids) -> Column:
    squared_distances = [
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    ]
    distances = array(*squared_distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
