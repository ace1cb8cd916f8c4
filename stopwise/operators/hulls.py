"""Convex hulls of clusters, with longitude as x and latitude as y.

The hull of several hulls equals the hull of all their points, so each task first reduces its partition to hull
vertices and only those are shuffled. Even a cluster with a third of all stops sends just a few rows per task to the
final stage.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stopwise.operators.points import filter_valid_points

_SORT_COLUMNS = ["cluster_id", "longitude", "latitude"]
_SCHEMA = "cluster_id BIGINT, vertex_no INT, latitude DOUBLE, longitude DOUBLE"
_RELATIVE_ERROR = 1e-15


def _orientation_test(
    points: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether the points at indices ``b`` lie right of the lines from ``a`` to ``c``, and the cross products.

    The test uses floating point where that is safe, and exact fractions for nearly collinear points.
    """
    ab = points[b] - points[a]
    ac = points[c] - points[a]
    lhs = ab[:, 0] * ac[:, 1]
    rhs = ab[:, 1] * ac[:, 0]
    is_right = lhs > rhs
    near_collinear = np.flatnonzero(
        np.abs(lhs - rhs) < _RELATIVE_ERROR * (np.abs(lhs) + np.abs(rhs))
    )
    exact_a, exact_b, exact_c = (
        np.frompyfunc(Fraction, 1, 1)(points[index[near_collinear]])
        for index in (a, b, c)
    )
    ab, ac = exact_b - exact_a, exact_c - exact_a
    is_right[near_collinear] = ab[:, 0] * ac[:, 1] > ab[:, 1] * ac[:, 0]
    return is_right, lhs - rhs


def _half_hull(cluster_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the indices of the hull vertices to the right of the line from each cluster's first point to its last.

    This is Quickhull vectorised over all clusters: each edge discards the points inside it and adds the farthest one.
    """
    is_endpoint = np.ones(len(points), dtype=bool)
    is_endpoint[1:-1] = cluster_ids[:-2] != cluster_ids[2:]
    vertices = np.flatnonzero(is_endpoint)
    candidates = np.flatnonzero(~is_endpoint)
    while len(candidates):
        edges = np.searchsorted(vertices, candidates)
        is_outside, distances = _orientation_test(
            points, vertices[edges - 1], candidates, vertices[edges]
        )
        farthest = (
            pd.Series(distances[is_outside], candidates[is_outside])
            .groupby(edges[is_outside])
            .idxmax()
            .to_numpy(int)
        )
        vertices = np.union1d(vertices, farthest)
        candidates = np.setdiff1d(candidates[is_outside], farthest)
    # Rounding error may have selected a farthest point that is not a true vertex, so remove any such points.
    while True:
        inner = np.flatnonzero(~is_endpoint[vertices])
        is_vertex, _ = _orientation_test(
            points, vertices[inner - 1], vertices[inner], vertices[inner + 1]
        )
        if is_vertex.all():
            return vertices
        vertices = np.delete(vertices, inner[~is_vertex])


def _hull_vertices(points_pdf: pd.DataFrame) -> pd.DataFrame:
    """Return the hull vertices of sorted, distinct points, numbered along each lower hull and then the upper hull."""
    cluster_ids = points_pdf["cluster_id"].to_numpy()
    points = points_pdf[["longitude", "latitude"]].to_numpy()
    lower = _half_hull(cluster_ids, points)
    upper = len(points) - 1 - _half_hull(cluster_ids[::-1], points[::-1])
    vertices = points_pdf.iloc[pd.unique(np.concatenate([lower, upper]))]
    return vertices.assign(vertex_no=vertices.groupby("cluster_id").cumcount() + 1)


def _compute_partition_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the hull vertices of each cluster in a sorted partition.

    A cluster can span batches, so the last cluster's vertices are carried over and processed with the next batch.
    """
    carryover = []
    for batch in batches:
        points_pdf = pd.concat([*carryover, batch])[_SORT_COLUMNS].drop_duplicates(
            ignore_index=True
        )
        vertices = _hull_vertices(points_pdf).sort_index()
        is_last_cluster = vertices["cluster_id"] == points_pdf["cluster_id"].iloc[-1]
        carryover = [vertices[is_last_cluster]]
        yield vertices[~is_last_cluster]
    yield from carryover


def compute_convex_hulls(clustered: DataFrame) -> DataFrame:
    """Return one row per vertex of each cluster's hull, numbered counter-clockwise from the minimum longitude."""
    points = (
        filter_valid_points(clustered)
        .where("cluster_id IS NOT NULL")
        .select(*_SORT_COLUMNS)
    )
    partial_hulls = points.sortWithinPartitions(*_SORT_COLUMNS).mapInPandas(
        _compute_partition_hulls, _SCHEMA
    )
    repartitioned = partial_hulls.repartition("cluster_id").sortWithinPartitions(
        *_SORT_COLUMNS
    )
    return repartitioned.mapInPandas(_compute_partition_hulls, _SCHEMA)
