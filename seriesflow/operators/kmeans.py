"""Deterministic k-means whose result is independent of partitioning.

MLlib samples its initial centres per partition. Here, k-means++ sampling uses hashes of the point
ids, and coordinates are summed as integers so that the order of addition does not matter. Each
iteration is a single aggregation over all points, shared by several separately initialized runs.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_STARTS = 4
MAX_ITERATIONS = 300
_SCALE = 2**30

Centres = list[list[float]]


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(features_col: str, centres: Centres) -> Column:
    """Return the nearest centre's squared `distance` and `cluster` index; ties go to the first."""

    def distance_to_centre(centre: Column, index: Column) -> Column:
        return F.struct(
            squared_distance(features_col, centre).alias("distance"),
            index.alias("cluster"),
        )

    centres_array = F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")
    return F.array_min(F.transform(centres_array, distance_to_centre))


def _init_kmeans_plus_plus(
    points: DataFrame, id_col: str, features_col: str, k: int
) -> list[Centres]:
    """Sample initial centres for each run, weighted by squared distance to the nearest one so far."""
    run_centres: list[Centres] = [[] for _ in range(N_STARTS)]

    def sample_centre(run_id: int, centres: Centres) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(id_col, F.lit(run_id), F.lit(len(centres))), 12
        )
        weight = (
            nearest_centre(features_col, centres)["distance"] if centres else F.lit(1.0)
        )
        return F.min_by(
            features_col, F.try_divide(-F.log((hash_bits + 0.5) / 2.0**52), weight)
        )

    for _ in range(k):
        sampled_centres = points.agg(
            *(sample_centre(*run) for run in enumerate(run_centres))
        ).first()
        if sampled_centres[0] is None:
            break
        run_centres = [
            [*centres, centre] for centres, centre in zip(run_centres, sampled_centres)
        ]
    return run_centres


def _exact_sum(value: Column) -> Column:
    return F.sum(F.rint(value * _SCALE).cast("bigint")) / _SCALE


def fit_centres(points: DataFrame, id_col: str, features_col: str, k: int) -> Centres:
    """Fit `k` centres to the arrays in `features_col`, capped at the number of distinct points.

    Coordinates should have a magnitude of about 1 or less. `points` is scanned many times.
    """
    run_centres = _init_kmeans_plus_plus(points, id_col, features_col, k)
    if not run_centres[0]:
        return []
    means = [
        _exact_sum(F.col(features_col)[axis]) / F.count("*")
        for axis in range(len(run_centres[0][0]))
    ]
    aggregates = F.array(means).alias("mean"), _exact_sum(F.col("distance")).alias(
        "cost"
    )
    active_runs = list(range(N_STARTS))
    run_losses = {}
    for _ in range(MAX_ITERATIONS):
        nearest_per_run = F.posexplode(
            F.array(
                [
                    nearest_centre(features_col, run_centres[run_id])
                    for run_id in active_runs
                ]
            )
        )
        assignments = points.select(features_col, nearest_per_run).select(
            features_col, "pos", "col.*"
        )
        cluster_stats = sorted(
            assignments.groupBy("pos", "cluster").agg(*aggregates).collect()
        )
        for position, run_id in enumerate(active_runs.copy()):
            clusters = {
                row.cluster: row for row in cluster_stats if row.pos == position
            }
            new_centres = [
                clusters[i].mean if i in clusters else centre
                for i, centre in enumerate(run_centres[run_id])
            ]
            run_losses[run_id] = len(new_centres) - len(clusters), sum(
                row.cost for row in clusters.values()
            )
            if new_centres == run_centres[run_id]:
                active_runs.remove(run_id)
            run_centres[run_id] = new_centres
        if not active_runs:
            break
    return run_centres[min(run_losses, key=run_losses.get)]
