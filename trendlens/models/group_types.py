"""Cluster groups into types, such as singles, families and tours, using k-means."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    lit,
    log2,
    max_by,
    size,
    struct,
)

from trendlens.functions.members import list_sum, plausible_ages
from trendlens.sources.scratch import materialize

Point = Sequence[float]

_PROFILE_COLUMNS = ("members", "avg_age", "age_range")


def build_group_profiles(messages: DataFrame) -> DataFrame:
    """Compute the count, mean and range of plausible ages for each message that has any."""
    ages = col("ages")
    return (
        messages.select("message_id", plausible_ages().alias("ages"))
        .filter(size(ages) > 0)
        .select(
            "message_id",
            size(ages).alias("members"),
            (list_sum(ages) / size(ages)).alias("avg_age"),
            (array_max(ages) - array_min(ages)).alias("age_range"),
        )
    )


def cluster_groups(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a ``cluster``, numbered in ascending order of centroid group size.

    Features are scaled so that doubling the group size equals ten years of age. The model is
    fitted to the distinct profiles, weighted by frequency, and the best of ``num_runs`` is kept.
    """
    points = materialize(
        profiles.groupBy(*_PROFILE_COLUMNS).agg(count("*").alias("weight"))
    )
    centroids = [
        row[0]
        for row in points.select(array(*_scaled_features())).take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = _reseed_empty_clusters(
            points, _fit_centroids(points, num_clusters, num_runs), num_clusters
        )
    return profiles.withColumn(
        "cluster", _find_nearest_centroid(sorted(centroids))["cluster"]
    )


def _scaled_features() -> list[Column]:
    return [log2("members"), col("avg_age") / 10, col("age_range") / 10]


def _find_nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of a profile's nearest centroid."""
    candidates = [
        struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(_scaled_features(), centroid)
            ),
            lit(cluster),
        )
        for cluster, centroid in enumerate(centroids)
    ]
    return array_min(
        array(*candidates).cast("array<struct<distance:double,cluster:int>>")
    )


def _fit_centroids(points: DataFrame, num_clusters: int, num_runs: int) -> list[Point]:
    vectors = points.select(
        array_to_vector(array(*_scaled_features())).alias("features"), "weight"
    )

    @inheritable_thread_target(points.sparkSession)
    def fit_kmeans(seed: int) -> tuple[float, list[Point]]:
        model = KMeans(
            k=num_clusters, weightCol="weight", seed=seed, maxIter=100, tol=0.01
        ).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    with ThreadPoolExecutor(num_runs) as pool:
        _, centroids = min(pool.map(fit_kmeans, range(num_runs)))
    return centroids


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed empty clusters with the profiles farthest from their nearest centroid."""
    while True:
        nearest = _find_nearest_centroid(centroids)
        nonempty_clusters, farthest_point, max_distance = points.select(
            collect_set(nearest["cluster"]),
            max_by(array(*_scaled_features()), nearest["distance"]),
            F.max(nearest["distance"]),
        ).first()
        if len(nonempty_clusters) == num_clusters or max_distance == 0:
            return centroids
        centroids = [
            *(centroids[cluster] for cluster in sorted(nonempty_clusters)),
            farthest_point,
        ]
