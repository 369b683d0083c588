"""Cluster score profiles with k-means.

Many students share the same combination of scores, so the iterations run on distinct combinations
weighted by count. Three scores from 0 to 100 give at most about a million combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    get,
    lit,
    percentile,
)

from gradeloom.functions.arithmetic import sum_columns, squared_distance
from gradeloom.functions.scores import has_all_scores, subject_of, sum_scores
from gradeloom.sources.scratch import materialize

Centroids = list[tuple[float, ...]]

_MAX_ITERATIONS = 500


def cluster_score_profiles(
    df: DataFrame, scores: Sequence[str], k: int = 4, tolerance: float = 0.25
) -> DataFrame:
    """Return rows with no missing scores, adding the nearest centroid's ``cluster_no`` and ``centre_<subject>``.

    Clusters are numbered by ascending total score. They are initialized from k quantile bins of the total score,
    so no seed is needed, and refined until every centroid is within ``tolerance`` of its cluster's mean.
    """
    complete_df = df.filter(has_all_scores(scores))
    points = materialize(complete_df.groupBy(*scores).agg(count("*").alias("_n")))
    centroids = _fit_kmeans(points, scores, k, tolerance) or [(0.0,) * len(scores)]
    centroid_cols = {
        f"centre_{subject_of(score)}": get(
            lit(list(coordinates)), col("cluster_no") - 1
        )
        for score, coordinates in zip(scores, zip(*centroids))
    }
    return complete_df.withColumn(
        "cluster_no", _nearest(scores, centroids)
    ).withColumns(centroid_cols)


def _fit_kmeans(
    points: DataFrame, scores: Sequence[str], k: int, tolerance: float
) -> Centroids:
    total_score = sum_scores(scores)
    histogram = points.groupBy(total_score.alias("total")).agg(F.sum("_n").alias("_n"))
    quantiles = histogram.agg(
        percentile("total", [i / k for i in range(1, k + 1)], col("_n"))
    ).first()[0]
    if not quantiles:
        return []
    centroids = sorted(
        _compute_centroids(
            points,
            scores,
            sum_columns((total_score > quantile).cast("int") for quantile in quantiles),
        ),
        key=sum,
    )
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < k and (
            point := _find_farthest_point(points, scores, centroids)
        ):
            centroids = sorted([*centroids, point], key=sum)
        means = _compute_centroids(points, scores, _nearest(scores, centroids))
        if (
            len(means) == len(centroids)
            and np.abs(np.subtract(means, centroids)).max() <= tolerance
        ):
            return centroids
        centroids = sorted(means, key=sum)
    raise ArithmeticError("The clusters did not settle")


def _squared_distances(scores: Sequence[str], centroids: Centroids) -> Column:
    return array(
        *(squared_distance(map(col, scores), centroid) for centroid in centroids)
    )


def _nearest(scores: Sequence[str], centroids: Centroids) -> Column:
    distances = _squared_distances(scores, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _compute_centroids(
    points: DataFrame, scores: Sequence[str], cluster: Column
) -> Centroids:
    """Return the weighted mean of each non-empty cluster, ordered by cluster number."""
    means = (F.sum(col(score) * col("_n")) / F.sum("_n") for score in scores)
    return [
        tuple(map(float, row[1:]))
        for row in sorted(points.groupBy(cluster).agg(*means).collect())
    ]


def _find_farthest_point(
    points: DataFrame, scores: Sequence[str], centroids: Centroids
) -> tuple[float, ...] | None:
    """Return the point with the largest weighted squared distance to its nearest centroid.

    Used to reseed an empty cluster. Returns None if every point is already a centroid.
    """
    cost = col("_n") * array_min(_squared_distances(scores, centroids))
    point = (
        points.filter(cost > 0).orderBy(cost.desc(), *scores).select(*scores).first()
    )
    return point and tuple(map(float, point))
