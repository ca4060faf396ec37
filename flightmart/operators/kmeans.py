"""K-means that runs to convergence and never leaves a cluster empty, neither of which MLlib guarantees."""

from collections.abc import Sequence
from functools import reduce
from math import dist
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = Sequence[float]


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 1e-4
) -> DataFrame:
    """Add a ``cluster`` label from 0 to ``k - 1``. There are fewer clusters only if there are fewer distinct points.

    Each iteration runs one aggregation over ``points``, which should therefore be materialized; only the
    centroids are collected to the driver. Iteration stops when no centroid moves by more than ``tolerance``.
    Features must not be null. The result is deterministic.
    """
    centroids: list[Centroid] = []
    while True:
        while len(centroids) < k and (
            new_centroid := _sample_next_centroid(points, features, centroids)
        ):
            centroids.append(new_centroid)
        clustered_df = points.withColumn(
            "cluster", _nearest_centroid(features, centroids)
        )
        cluster_rows = (
            clustered_df.groupBy("cluster").agg(*map(F.avg, features)).collect()
        )
        means = [row[1:] for row in sorted(cluster_rows)]
        if len(means) == len(centroids) and all(
            shift <= tolerance for shift in map(dist, means, centroids)
        ):
            return clustered_df
        centroids = means


def _sample_next_centroid(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Sample a point with probability proportional to its squared distance to the nearest centroid (k-means++)."""
    weight = (
        F.array_min(_squared_distances(features, centroids))
        if centroids
        else F.lit(1.0)
    )
    uniform = (F.hash(F.lit(len(centroids)), *features) + 2.0**31 + 0.5) / 2.0**32
    return (
        points.where(weight > 0)
        .orderBy(-F.log(uniform) / weight, *features)
        .select(*features)
        .first()
    )


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    def squared_distance_to(centroid: Centroid) -> Column:
        return reduce(
            add,
            (
                (F.col(name) - value) ** 2
                for name, value in zip(features, centroid, strict=True)
            ),
        )

    return F.array(*map(squared_distance_to, centroids)).cast("array<double>")
