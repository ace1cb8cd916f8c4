"""Brute-force, single-machine reference implementations of the algorithms, using full pairwise comparisons."""

from collections import defaultdict

import numpy as np

EARTH_RADIUS_KM = 6371.0088


def distances_km(points_a, points_b) -> np.ndarray:
    a = np.radians(np.asarray(points_a, float))[:, None]
    b = np.radians(np.asarray(points_b, float))[None]
    hav_deltas = np.sin((a - b) / 2) ** 2
    haversine = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def groups(members, labels) -> list[list]:
    """Group members by label and return the sorted groups, so clusterings compare equal regardless of label values."""
    members_by_label = defaultdict(list)
    for member, label in zip(members, labels, strict=True):
        members_by_label[label].append(member)
    return sorted(sorted(group) for group in members_by_label.values())


def ward(positions, threshold: float) -> tuple[np.ndarray, list[tuple]]:
    """Run Ward clustering, always merging the lowest-cost pair. Return labels and (cost, members, members) merges."""
    centroids = np.radians(np.asarray(positions, float))
    sizes = np.ones(len(centroids))
    labels = np.arange(len(centroids))
    merges = []
    costs = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    np.fill_diagonal(costs, np.inf)
    while True:
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        if costs[a, b] >= threshold:
            return labels, merges
        merges.append(
            (costs[a, b], np.flatnonzero(labels == a), np.flatnonzero(labels == b))
        )
        centroids[a] += (centroids[b] - centroids[a]) * sizes[b] / (sizes[a] + sizes[b])
        sizes[a], sizes[b], labels[labels == b] = sizes[a] + sizes[b], 0, a
        factor = np.sqrt(2 * sizes[a] * sizes / (sizes[a] + sizes))
        costs[a] = costs[:, a] = np.where(
            sizes > 0, factor * np.linalg.norm(centroids - centroids[a], axis=1), np.inf
        )
        costs[b] = costs[:, b] = costs[a, a] = np.inf


def dbscan(positions, radius_km: float, min_points: int) -> list[tuple[str, int]]:
    """Return each point's DBSCAN role (core, border or noise) and cluster label, expanding clusters in input order."""
    is_neighbour = distances_km(positions, positions) <= radius_km
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.full(len(is_neighbour), -1)
    for seed in np.flatnonzero(is_core):
        label = labels.max() + 1
        stack = [seed] if labels[seed] < 0 else []
        while stack:
            new_members = np.flatnonzero(is_neighbour[stack.pop()] & (labels < 0))
            labels[new_members] = label
            stack += [point for point in new_members if is_core[point]]
    return list(
        zip(
            np.select([is_core, labels >= 0], ["core", "border"], "noise").tolist(),
            labels.tolist(),
        )
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def inertia(points: np.ndarray, weights: np.ndarray, centroids: np.ndarray) -> float:
    return float(weights @ squared_distances(points, centroids).min(axis=1))


def lloyd_step(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    labels = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            np.average(points[labels == label], 0, weights[labels == label])
            for label in np.unique(labels)
        ]
    )


def median_kmeans_inertia(points: np.ndarray, weights: np.ndarray, k: int) -> float:
    """Return the median inertia of five converged k-means++ fits."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(5):
        seed_indices = []
        min_sq_dists = np.full(len(points), np.inf)
        sampling_weights = weights
        while len(seed_indices) < k:
            seed_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            min_sq_dists = np.minimum(
                min_sq_dists, squared_distances(points, points[seed_indices[-1:]])[:, 0]
            )
            sampling_weights = weights * min_sq_dists
        centroids = points[seed_indices]
        while not np.array_equal(
            new_centroids := lloyd_step(points, weights, centroids), centroids
        ):
            centroids = new_centroids
        inertias.append(inertia(points, weights, centroids))
    return float(np.median(inertias))


def cluster_drift(stored_pairs, recomputed_pairs) -> list[tuple]:
    """Return each stored cluster's overlap statistics against the recomputed clusters, given (stop id, label) pairs."""
    stored = defaultdict(set)
    recomputed = defaultdict(set)
    for clusters, pairs in ((stored, stored_pairs), (recomputed, recomputed_pairs)):
        for stop_id, label in pairs:
            if stop_id is not None:
                clusters[label].add(stop_id)
    rows = []
    for label, stop_ids in stored.items():
        overlaps = [
            stop_ids & members for members in recomputed.values() if stop_ids & members
        ]
        max_overlap = max(map(len, overlaps), default=0)
        rows.append(
            (
                label,
                len(stop_ids),
                len(set().union(*overlaps)),
                len(overlaps),
                max_overlap,
                max_overlap / len(stop_ids),
            )
        )
    return rows
