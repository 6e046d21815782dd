"""Weighted k-means whose result does not depend on how the rows are partitioned.

MLlib's KMeans ignores weights during initialization, picks initial centres that depend on the
partitioning, and may leave a cluster empty. This implementation samples seed candidates from all
points as in k-means|| (Bahmani et al., 2012), but deterministically by hash. Lloyd's iterations
then also run over all points, with one aggregation per iteration.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from haulscope.session import materialize

_SEED_PASSES = 5
_CANDIDATES_PER_CENTRE_AND_PASS = 2
# Each task returns its own top candidates, so this bounds the rows collected per pass.
_SEED_TASKS = 1024
_SEED_ATTEMPTS = 8
_SEED_STEPS = 12
_MAX_STEPS = 300

_NEAREST_SCHEMA = "struct<square: double, candidate: int>"


@dataclass(frozen=True)
class Clusters:
    """Cluster centres and the weighted means of their assigned points, one row per cluster."""

    centres: np.ndarray
    means: np.ndarray


def with_nearest_centre(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's index as ``cluster`` and its squared distance as ``square``.

    Ties go to the lower index.
    """
    if len(centres) == 0:
        return points.filter(lit(False)).withColumns(
            {"cluster": lit(0), "square": lit(0.0)}
        )
    sq_distance_exprs = (
        " + ".join(
            f"pow({name} - ({float(value)!r}D), 2)"
            for name, value in zip(columns, centre)
        )
        for centre in centres
    )
    return (
        points.withColumn("_squares", expr(f"array({', '.join(sq_distance_exprs)})"))
        .withColumn("square", array_min("_squares"))
        .withColumn(
            "cluster", array_position("_squares", col("square")).cast("int") - 1
        )
        .drop("_squares")
    )


def k_means(
    points: DataFrame,
    columns: Sequence[str],
    k: int,
    tolerance: float,
    project: Callable[[np.ndarray], np.ndarray] = lambda means: means,
    sort_centres: Callable[[np.ndarray], np.ndarray] = lambda centres: centres,
) -> Clusters:
    """Cluster distinct ``points`` weighted by their ``weight`` column.

    With fewer than k points, each point gets its own cluster. Converges when no cluster is empty
    and each centre is within ``tolerance`` of its projected mean. ``project`` maps means to valid
    centres, and ``sort_centres`` determines the cluster order.
    """
    sample, weights = _sample_seed_candidates(points, columns, k)
    if len(sample) == 0:
        return Clusters(sample, sample)
    centres = _seed_centres(sample, weights, min(k, len(sample)), project)

    for _ in range(_MAX_STEPS):
        centres = sort_centres(centres)
        assigned = with_nearest_centre(points, columns, centres)
        mean_exprs = (
            F.sum(col(name) * col("weight")) / F.sum("weight") for name in columns
        )
        cluster_rows = sorted(assigned.groupBy("cluster").agg(*mean_exprs).collect())
        means = np.array([row[1:] for row in cluster_rows])
        if len(cluster_rows) < len(centres):
            # Reseed an empty cluster with the point farthest from its assigned centre.
            farthest = (
                assigned.orderBy(desc("square"), *columns).select(*columns).first()
            )
            empty_cluster = min(
                set(range(len(centres))) - {row.cluster for row in cluster_rows}
            )
            centres[empty_cluster] = farthest
        elif np.linalg.norm(project(means) - centres, axis=1).max() <= tolerance:
            return Clusters(centres, means)
        else:
            # Round to float32 so that summation order does not affect later iterations.
            centres = project(means.astype(np.float32).astype(float))
    raise RuntimeError(f"k-means did not settle within {_MAX_STEPS} steps.")


def _sample_seed_candidates(
    points: DataFrame, columns: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample seed candidates, each weighted by the total weight of the points nearest to it.

    Each pass samples by weight times squared distance to the nearest existing candidate. A small
    but remote group therefore becomes the most likely to be sampled until it has a candidate.
    """
    assigned = points.select(
        *columns, "weight", lit(None).cast(_NEAREST_SCHEMA).alias("nearest")
    )
    candidates = np.empty((0, len(columns)))
    for pass_index in range(_SEED_PASSES):
        uniform = (
            shiftrightunsigned(xxhash64(lit(pass_index), *columns), 11) + 1
        ) / 2.0**53
        sampling_weight = col("weight") * coalesce("nearest.square", lit(1.0))
        sampled = (
            assigned.filter(sampling_weight > 0)
            .coalesce(_SEED_TASKS)
            .orderBy(desc(sampling_weight / uniform), *columns)
            .select(*columns)
            .take(k * _CANDIDATES_PER_CENTRE_AND_PASS)
        )
        if not sampled:
            break
        new_nearest = struct(
            "square", (col("cluster") + len(candidates)).alias("candidate")
        )
        assigned = materialize(
            with_nearest_centre(assigned, columns, np.array(sampled)).select(
                *columns, "weight", least("nearest", new_nearest).alias("nearest")
            )
        )
        candidates = np.vstack([candidates, sampled])
    weights = dict(assigned.groupBy("nearest.candidate").sum("weight").collect())
    return candidates, np.array(
        [weights.get(i, 0) for i in range(len(candidates))], float
    )


def _seed_centres(
    sample: np.ndarray,
    weights: np.ndarray,
    k: int,
    project: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the best of several k-means++ seedings of the sample, refined by Lloyd's algorithm."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((sample[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def fit_centres() -> np.ndarray:
        centres = np.empty((0, sample.shape[1]))
        scores = weights
        while len(centres) < k and scores.sum() > 0:
            centres = np.vstack(
                [centres, sample[rng.choice(len(sample), p=scores / scores.sum())]]
            )
            scores = weights * squared_distances(centres).min(axis=1)
        for _ in range(_SEED_STEPS):
            membership = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            non_empty = membership.sum(axis=1) > 0
            membership = membership[non_empty] / membership[non_empty].sum(
                axis=1, keepdims=True
            )
            centres[non_empty] = project(membership @ sample)
        return centres

    attempts = (fit_centres() for _ in range(_SEED_ATTEMPTS))
    return min(
        attempts, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
