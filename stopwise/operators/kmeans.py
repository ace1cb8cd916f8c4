"""Weighted k-means on unprojected degrees, fitting one or many values of k in the same passes over the data.

Seeding follows k-means|| (Bahmani et al., 2012): a few passes sample a bounded number of candidates, favouring points
far from those already sampled, and a further pass computes their weights. Centres fitted to this weighted sample are
then refined on the full data with Lloyd's algorithm, using partial aggregation within each partition.

MLlib's estimator would need a series of passes per k, ignores weights while seeding, and may return fewer than k
clusters. Sampling here is based on a hash of the position, so partitioning and row order do not affect the fit.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, pandas_udf

from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import repartition_for_parallelism
from stopwise.sources.workspace import checkpoint_rows

AREAS = 150
SEED = 42
TOLERANCE = 0.002
MAX_PASSES = 300

_DRAWS = 3
_MIN_DRAW_SIZE = 512
_DRAW_SIZE_PER_CENTRE = 8
_RESTARTS = 3
_DISTANCE_BLOCK = 1 << 16
_CURVE_SCHEMA = pa.schema(
    {
        "k": pa.int32(),
        "points": pa.int64(),
        "inertia": pa.float64(),
        "centres": pa.list_(pa.list_(pa.float64())),
    }
)


@dataclass(frozen=True)
class KMeansResult:
    """Fitted centres as (latitude, longitude) rows, the total point weight, and the weighted sum of squared distances."""

    centres: np.ndarray
    weight: float
    inertia: float


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2


def _nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    block_size = max(_DISTANCE_BLOCK // len(centres), 1)
    blocks = np.split(points, range(block_size, len(points), block_size))
    return np.concatenate(
        [_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight, weighted north and east offsets from its centre, and inertia."""
    labels = _nearest_centre_indices(points, centres)
    offsets = points - centres[labels]
    terms = (1, offsets[:, 0], offsets[:, 1], (offsets**2).sum(axis=1))
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty clusters as the new centres, and the resulting reduction in inertia."""
    non_empty = sums[:, 0] > 0
    shift = sums[non_empty, 1:3] / sums[non_empty, :1]
    return centres[non_empty] + shift, float(
        sums[non_empty, 0] @ (shift**2).sum(axis=1)
    )


def _partition_cluster_sums(
    batches: Iterator[pd.DataFrame], models: list[np.ndarray]
) -> Iterator[pd.DataFrame]:
    total = np.zeros((sum(map(len, models)), 4))
    for batch in batches:
        points, weights = (
            batch[COORDINATE_COLUMNS].to_numpy(),
            batch["weight"].to_numpy(),
        )
        total += np.vstack(
            [_cluster_sums(points, weights, centres) for centres in models]
        )
    yield pd.DataFrame(
        total, columns=["weight", "north", "east", "inertia"]
    ).reset_index(names="centre")


def _aggregate_cluster_sums(
    weighted_points: DataFrame, models: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute :func:`_cluster_sums` over the full data for several sets of centres in one pass."""
    schema = "centre BIGINT, weight DOUBLE, north DOUBLE, east DOUBLE, inertia DOUBLE"
    partial_sums = weighted_points.mapInPandas(
        partial(_partition_cluster_sums, models=models), schema
    )
    sums = np.array(
        sorted(
            partial_sums.groupBy("centre")
            .sum("weight", "north", "east", "inertia")
            .collect()
        )
    )
    return np.split(sums[:, 1:], np.cumsum([len(centres) for centres in models])[:-1])


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the ``cluster_id``, ``centre_latitude`` and ``centre_longitude`` nearest to each row."""

    @pandas_udf("cluster_id BIGINT, centre_latitude DOUBLE, centre_longitude DOUBLE")
    def assign(latitude: pd.Series, longitude: pd.Series) -> pd.DataFrame:
        labels = _nearest_centre_indices(
            np.column_stack([latitude, longitude]), centres
        )
        return pd.DataFrame(
            centres[labels], columns=["centre_latitude", "centre_longitude"]
        ).assign(cluster_id=labels)

    return assign(*COORDINATE_COLUMNS)


def _draw(
    weighted_points: DataFrame, selected: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Add up to ``count`` positions to ``selected``, sampled by weight times squared distance to the nearest one."""
    sampling_weight = "weight"
    if len(selected):
        weighted_points = weighted_points.withColumn("near", nearest_centre(selected))
        sampling_weight = "weight * (pow(latitude - near.centre_latitude, 2) + pow(longitude - near.centre_longitude, 2))"
    uniform = f"(pmod(xxhash64(latitude, longitude, {seed}, {len(selected)}), {2**52}) + 0.5D) / {2**52}"
    keyed_points = weighted_points.selectExpr(
        *COORDINATE_COLUMNS, f"try_divide(-ln({uniform}), {sampling_weight}) AS wait"
    )
    sampled_rows = keyed_points.orderBy(
        asc_nulls_last("wait"), *COORDINATE_COLUMNS
    ).take(count)
    return np.vstack(
        [selected, *(row[:2] for row in sampled_rows if row.wait is not None)]
    )


def _fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> KMeansResult:
    """Run greedy k-means++ and Lloyd's algorithm on the bounded, weighted sample."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(points[centre_indices], points)[0]
    while len(centre_indices) < k and (inertia := weights @ min_sq_distances) > 0:
        trials = rng.choice(
            len(points), 2 + int(math.log(k)), p=weights * min_sq_distances / inertia
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(points[trials], points)
        )
        best_trial = (trial_sq_distances * weights).sum(axis=1).argmin()
        centre_indices.append(trials[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    centres = points[centre_indices]
    for _ in range(MAX_PASSES):
        sums = _cluster_sums(points, weights, centres)
        centres, improvement = _update_centres(centres, sums)
        if improvement <= TOLERANCE / 10 * sums[:, 3].sum():
            break
    return KMeansResult(centres, weights.sum(), sums[:, 3].sum() - improvement)


def _seed_centres(
    weighted_points: DataFrame, k_values: set[int], seed: int
) -> dict[int, np.ndarray]:
    """Return initial centres for each k, capping k at the number of distinct positions."""
    sample_size = max(_MIN_DRAW_SIZE, _DRAW_SIZE_PER_CENTRE * max(k_values))
    candidates = np.empty((0, 2))
    for round_no in range(1, _DRAWS + 1):
        candidates = _draw(weighted_points, candidates, sample_size, seed)
        if len(candidates) < round_no * sample_size:
            break
    if not len(candidates):
        return {}
    [sums] = _aggregate_cluster_sums(weighted_points, [candidates])
    points = _update_centres(candidates, sums)[0]
    weights = sums[sums[:, 0] > 0, 0]
    initial_centres = {}
    for k in {min(k, len(points)) for k in k_values}:
        rng = np.random.default_rng([seed, k])
        fits = [_fit_local_kmeans(points, weights, k, rng) for _ in range(_RESTARTS)]
        initial_centres[k] = min(fits, key=lambda fit: fit.inertia).centres
    return initial_centres


def fit_kmeans(
    points: DataFrame, k_values: Iterable[int], weight: str = "1", seed: int = SEED
) -> dict[int, KMeansResult]:
    """Fit exactly k non-empty clusters for each k, capping k at the number of distinct positions.

    A fit has converged when updating its centres would reduce its inertia by a fraction of at most ``TOLERANCE``.
    """
    k_values = set(k_values)
    if not k_values or min(k_values) < 1:
        raise ValueError("k must be at least 1")
    weighted_points = points.groupBy(*COORDINATE_COLUMNS).agg(
        expr(f"double(sum({weight})) AS weight")
    )
    weighted_points = checkpoint_rows(
        repartition_for_parallelism(weighted_points, COORDINATE_COLUMNS)
    )
    unconverged = _seed_centres(weighted_points, k_values, seed)
    fits = {}
    for _ in range(MAX_PASSES):
        if not unconverged:
            return dict(sorted(fits.items()))
        for (k, centres), sums in zip(
            list(unconverged.items()),
            _aggregate_cluster_sums(weighted_points, list(unconverged.values())),
        ):
            new_centres, improvement = _update_centres(centres, sums)
            if len(new_centres) < k:
                unconverged[k] = _draw(
                    weighted_points, new_centres, k - len(new_centres), seed
                )
            elif improvement > TOLERANCE * sums[:, 3].sum() and not np.array_equal(
                new_centres, centres
            ):
                unconverged[k] = new_centres
            else:
                fits[k] = KMeansResult(
                    unconverged.pop(k), float(sums[:, 0].sum()), float(sums[:, 3].sum())
                )
    raise RuntimeError(f"k-means did not converge within {MAX_PASSES} passes")


def kmeans(
    stops: DataFrame, k: int = AREAS, weight: str = "1", seed: int = SEED
) -> DataFrame:
    """Cluster the stops with valid coordinates, adding each stop's ``cluster_id`` and cluster centre."""
    points = filter_valid_points(stops)
    fits = list(fit_kmeans(points, [k], weight, seed).values())
    centres = fits[0].centres if fits else np.empty((0, 2))
    return points.withColumn("centre", nearest_centre(centres)).select(
        *points.columns, "centre.*"
    )


def compute_elbow_curve(
    stops: DataFrame, k_values: Iterable[int], seed: int = SEED
) -> DataFrame:
    """Return one row per k, up to the number of distinct positions, with the point count, inertia and centres."""
    k_values = set(k_values)
    fits = fit_kmeans(filter_valid_points(stops), k_values, seed=seed)
    rows = [
        {
            "k": k,
            "points": int(fit.weight),
            "inertia": fit.inertia,
            "centres": fit.centres.tolist(),
        }
        for k, fit in fits.items()
        if k in k_values
    ]
    return stops.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _CURVE_SCHEMA))
