"""Grouping series by k-means, with the same result on any cluster.

The starting centres come from a sample that a seeded hash picks, and means are summed as decimals,
which do not depend on the order of the rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.workspace import materialize

_SAMPLE_PROFILES = 10_000
_STARTS = 10
_MAX_PASSES = 1000


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _fit_local_kmeans(
    points: np.ndarray, clusters: int, draws: np.random.Generator
) -> np.ndarray:
    """One k-means solution of distinct points, from a k-means++ start."""
    centres = draws.choice(points, 1)
    while len(centres) < clusters:
        gaps = _squared_distances(points, centres).min(axis=1)
        centres = np.vstack([centres, draws.choice(points, p=gaps / gaps.sum())])
    for _ in range(_MAX_PASSES):
        nearest, before = _squared_distances(points, centres).argmin(axis=1), centres
        centres = np.array(
            [points[nearest == group].mean(axis=0) for group in np.unique(nearest)]
        )
        if np.array_equal(centres, before):
            break
    return centres


def _init_centres(profiles: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """The best of several solutions for a sample of the distinct profiles."""
    shape = F.transform("profile", lambda share: F.round(share, 12)).alias("shape")
    shapes = profiles.select(shape).distinct()
    sample = shapes.orderBy(F.xxhash64(F.lit(seed), "shape")).take(_SAMPLE_PROFILES)
    points, draws = np.array([row.shape for row in sample]), np.random.default_rng(seed)
    if len(points) > clusters:
        solutions = [_fit_local_kmeans(points, clusters, draws) for _ in range(_STARTS)]
        points = min(
            solutions,
            key=lambda each: _squared_distances(points, each).min(axis=1).sum(),
        )
    return sorted(points.tolist())


def _assign_clusters(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest centre's number as ``cluster``, and the ``distance`` to it."""
    squares = (
        " + ".join(
            f"pow(profile[{place}] - {value!r}D, 2)"
            for place, value in enumerate(centre)
        )
        for centre in centres
    )
    distances = F.array(*(F.sqrt(F.expr(total)) for total in squares)).cast(
        "array<double>"
    )
    cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return profiles.withColumns(
        {"cluster": cluster, "distance": F.array_min(distances)}
    )


def with_clusters(
    profiles: DataFrame, width: int, clusters: int, seed: int
) -> DataFrame:
    """Cluster rows of ``id`` and a ``profile`` array of ``width`` shares.

    Adds ``cluster``, numbered from 0 in the order of the centres, and the ``distance`` to the mean
    profile of that cluster. With no more distinct profiles than clusters, each gets its own. Every
    pass covers all rows, and a cluster that runs empty starts again at the farthest profile.
    """
    profiles = materialize(profiles)
    centres = _init_centres(profiles, clusters, seed)
    sums = (
        F.sum(F.get("profile", place).cast("decimal(26, 20)")) for place in range(width)
    )
    mean = F.array(*(total.cast("double") / F.count("*") for total in sums))
    for _ in range(_MAX_PASSES):
        members = _assign_clusters(profiles, centres)
        means = [centre for _, centre in members.groupBy("cluster").agg(mean).collect()]
        if empty := len(centres) - len(means):
            means += [
                row.profile
                for row in members.orderBy(F.desc("distance"), "id").take(empty)
            ]
        if sorted(means) == centres:
            return members
        centres = sorted(means)
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes")
