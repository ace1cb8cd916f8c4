"""Exact Ward clustering below a cost threshold, on latitude and longitude in radians.

Merging clusters of sizes a and b costs sqrt(2ab / (a + b)) times the distance between their centroids. This cost is
*reducible* (Murtagh, 1983): mutual nearest neighbours will merge regardless of any other merges, so merging them
immediately gives the same result as always merging the lowest-cost pair.

Each pass sorts the open clusters along a Z-order curve and partitions the plane into tiles with a bounded number of
clusters. Each tile applies the merges for which no outside cluster could be cheaper, and closes the clusters that can
never merge again. The rest lie near tile boundaries and are the only input to the next pass, on a shifted grid.

Tile capacity is fixed. A tile may be too small to confirm the nearest neighbour of a very large cluster, so a pass
that makes little progress is followed by a global search, which merges every mutual pair and therefore at least one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    radians,
)

from stopwise.functions.geo import COORDINATE_COLUMNS, z_order
from stopwise.operators.components import find_roots
from stopwise.operators.nearest import DistanceMetric, find_nearest_sites
from stopwise.operators.ordering import with_global_index, range_partition_and_sort
from stopwise.operators.points import filter_valid_points, deduplicate_positions
from stopwise.operators.sizing import Sized, checkpoint_with_size, target_parallelism
from stopwise.sources.workspace import checkpoint_rows

THRESHOLD = 0.001
TILE_CLUSTERS = 2500

_TILES_PER_TASK = 100
_COST_BLOCK = 1 << 16
_LEAST_PROGRESS = 0.1
_PASSES_PER_PLAN = 8
_MOVE_BYTES = 32
# The grid spans 8 radians in 2**31 steps per side, which covers every position for any offset below 1.
_GRID_BITS = 31
_GRID_STEP = 8 / 2**_GRID_BITS
_ALL_CODES = 4**_GRID_BITS
_PASS_SCHEMA = (
    "node BIGINT, state STRING, north DOUBLE, east DOUBLE, weight BIGINT, first_stop STRING, "
    "cost DOUBLE, own_weight BIGINT, own_stop STRING, partner_stop STRING"
)

# A cluster's vector is its centroid and size. The lower bound for a bounding box uses its minimum cluster size.
_TO_CLUSTER = (
    "sqrt((pow(point_x - x, 2) + pow(point_y - y, 2)) / (0.5D / point_z + 0.5D / z))"
)
_MERGE_COST = DistanceMetric(
    lambda: {"x": col("north"), "y": col("east"), "z": col("weight")},
    _TO_CLUSTER,
    """sqrt((pow(greatest(low_x - point_x, point_x - high_x, 0), 2)
           + pow(greatest(low_y - point_y, point_y - high_y, 0), 2)) / (0.5D / point_z + 0.5D / low_z))""",
    lambda: expr(_TO_CLUSTER),
    "cost",
)


def _split_into_tiles(
    codes: np.ndarray, owned: range, capacity: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split sorted Z-order codes into tiles within the ``owned`` range, yielding (row slice, low corner, high corner).

    A single grid cell that still needs splitting is chunked into zero-width tiles, which cannot confirm a neighbour.
    """
    stack = [(0, 2 * _GRID_BITS, np.zeros(2))]
    while stack:
        first_code, bits, corner = stack.pop()
        last_code = first_code + (1 << bits) - 1
        start, stop = np.searchsorted(codes, [first_code, last_code + 1])
        extent = np.array([1 << bits // 2, 1 << (bits + 1) // 2])
        if start == stop:
            continue
        must_split = (
            stop - start > capacity or first_code not in owned or last_code not in owned
        )
        if must_split and not bits:
            yield from (
                (slice(row, min(row + capacity, stop)), corner, corner)
                for row in range(start, stop, capacity)
            )
        elif must_split:
            offset = extent / 2 * ([0, 1] if bits % 2 else [1, 0])
            stack += [
                (first_code, bits - 1, corner),
                (first_code + (1 << bits - 1), bits - 1, corner + offset),
            ]
        elif bits == 2 * _GRID_BITS:
            yield slice(start, stop), corner - np.inf, corner + np.inf
        else:
            yield slice(start, stop), corner, corner + extent


class _Tile:
    """The clusters of one tile, stored as parallel arrays. A merge keeps one cluster and absorbs the other into it."""

    def __init__(self, clusters: pd.DataFrame, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        self.nodes = clusters["node"].to_numpy()
        self.mean = clusters[["north", "east"]].to_numpy(copy=True)
        self.weight = clusters["weight"].to_numpy(copy=True)
        # Encode stop ids as sort ranks, with nulls last.
        ranks, unique_ids = pd.factorize(clusters["first_stop"], sort=True)
        self.stop = np.where(ranks < 0, len(unique_ids), ranks)
        self.stop_ids = np.append(unique_ids.to_numpy(object), None)

        self.index = np.arange(len(clusters))
        self.parent, self.partner, self.cost = (
            self.index.copy(),
            self.index.copy(),
            np.zeros(len(clusters)),
        )
        # Pre-merge values of each absorbed cluster and of the cluster it merged into.
        self.own_weight, self.own_stop, self.partner_stop = (
            self.weight.copy(),
            self.stop.copy(),
            self.stop.copy(),
        )

    def _is_alive(self) -> np.ndarray:
        return self.parent == self.index

    def _cost_beyond_walls(self) -> np.ndarray:
        """Return a lower bound on the cost of a cross-tile merge: that of a single point on the nearest boundary."""
        boundary_distance = np.minimum(self.mean - self.low, self.high - self.mean).min(
            axis=1
        )
        return np.sqrt(2 * self.weight / (self.weight + 1)) * boundary_distance

    def _find_partners(self, pending: np.ndarray) -> None:
        """Update the nearest neighbour and merge cost of each ``pending`` cluster, in blocks to bound memory use."""
        active = self.index[self._is_alive()]
        north = self.mean[active, 0]
        east = self.mean[active, 1]
        half_inv_weight = 0.5 / self.weight[active]
        block_size = max(_COST_BLOCK // len(active), 1)
        for block in np.split(
            np.searchsorted(active, pending),
            range(block_size, len(pending), block_size),
        ):
            squared_costs = (north[block, None] - north) ** 2 + (
                east[block, None] - east
            ) ** 2
            squared_costs /= half_inv_weight[block, None] + half_inv_weight
            squared_costs[np.arange(len(block)), block] = np.inf
            self.partner[active[block]] = active[squared_costs.argmin(axis=1)]
            self.cost[active[block]] = np.sqrt(squared_costs.min(axis=1))

    def _absorb(self, kept: np.ndarray, absorbed: np.ndarray) -> None:
        """Merge ``absorbed`` into ``kept`` pairwise. Both rows are updated, so the absorbed row records the merge."""
        mean = self.mean
        weight = self.weight
        stop = self.stop
        self.parent[absorbed] = kept
        (
            self.own_weight[absorbed],
            self.own_stop[absorbed],
            self.partner_stop[absorbed],
        ) = (weight[absorbed], stop[absorbed], stop[kept])
        total = weight[kept] + weight[absorbed]
        mean[kept] = mean[absorbed] = (
            mean[kept] * weight[kept, None] + mean[absorbed] * weight[absorbed, None]
        ) / total[:, None]
        weight[kept] = weight[absorbed] = total
        stop[kept] = stop[absorbed] = np.minimum(stop[kept], stop[absorbed])

    def merge(self, cuts: Sequence[float]) -> pd.DataFrame:
        """Apply all merges that are safe within the tile, and return each cluster's state and its root at each cut."""
        index = self.index
        partner = self.partner
        cost = self.cost
        threshold = max(cuts)
        pending = index
        while len(pending):
            self._find_partners(pending)
            is_safe = (
                self._is_alive()
                & (cost < threshold)
                & (cost <= self._cost_beyond_walls())
            )
            kept = index[
                is_safe
                & is_safe[partner]
                & (partner[partner] == index)
                & (index < partner)
            ]
            self._absorb(kept, partner[kept])
            pending = index[self._is_alive() & np.isin(partner, [kept, partner[kept]])]

        may_merge = np.minimum(cost, self._cost_beyond_walls()) < threshold
        roots = (
            self.nodes[find_roots(np.where(cost < cut, self.parent, index))]
            for cut in cuts
        )
        return pd.DataFrame(
            {
                "node": self.nodes,
                "state": np.select(
                    [~self._is_alive(), may_merge], ["merged", "open"], "closed"
                ),
                "north": self.mean[:, 0],
                "east": self.mean[:, 1],
                "weight": self.weight,
                "first_stop": self.stop_ids[self.stop],
                "cost": cost,
                "own_weight": self.own_weight,
                "own_stop": self.stop_ids[self.own_stop],
                "partner_stop": self.stop_ids[self.partner_stop],
                **{f"root_{cut_no}": root for cut_no, root in enumerate(roots)},
            }
        )


def _merge_range(
    batches: Iterator[pd.DataFrame],
    origin: np.ndarray,
    capacity: int,
    cuts: Sequence[float],
    owned: dict[int, range],
) -> Iterator[pd.DataFrame]:
    """Merge the clusters in one range partition of the Z-order curve, tile by tile."""
    batches = list(batches)
    if not batches:
        return
    clusters = pd.concat(batches, ignore_index=True)
    tile_results = [
        _Tile(
            clusters[row_slice], origin + low * _GRID_STEP, origin + high * _GRID_STEP
        ).merge(cuts)
        for row_slice, low, high in _split_into_tiles(
            clusters["code"].to_numpy(), owned[clusters["_range"][0]], capacity
        )
    ]
    yield pd.concat(tile_results, ignore_index=True)


def _owned_codes(partitioned: DataFrame) -> dict[int, range]:
    """Map each range partition to the codes between the previous partition's maximum and the next one's minimum."""
    bounds = sorted(
        partitioned.groupBy("_range").agg(F.min("code"), F.max("code")).collect()
    )
    starts = [0, *(max_code + 1 for _, _, max_code in bounds)]
    ends = [*(min_code for _, min_code, _ in bounds[1:]), _ALL_CODES]
    return {
        partition_id: range(start, end)
        for (partition_id, _, _), start, end in zip(bounds, starts, ends)
    }


def _merge_within_tiles(
    clusters: DataFrame, count: int, capacity: int, cuts: Sequence[float], pass_no: int
) -> DataFrame:
    # Irrational offsets prevent tile boundaries from lining up across passes.
    origin = -math.pi - np.array([math.sqrt(2), math.sqrt(3)]) * (pass_no + 1) % 1
    code = z_order(
        *(
            f"floor(({axis} - {start}D) / {_GRID_STEP}D)"
            for axis, start in zip(("north", "east"), origin)
        )
    )
    num_tiles = max(math.ceil(count / capacity), 1)
    num_tasks = max(
        min(num_tiles, target_parallelism(clusters.sparkSession)),
        math.ceil(num_tiles / _TILES_PER_TASK),
    )
    encoded = clusters.select(
        "node", "north", "east", "weight", "first_stop", code.alias("code")
    )
    partitioned = range_partition_and_sort(
        encoded, ["code", "north", "east"], num_tasks
    )
    merge_partition = partial(
        _merge_range,
        origin=origin,
        capacity=capacity,
        cuts=cuts,
        owned=_owned_codes(partitioned),
    )
    root_fields = "".join(f", root_{cut_no} BIGINT" for cut_no in range(len(cuts)))
    return checkpoint_rows(
        partitioned.mapInPandas(merge_partition, _PASS_SCHEMA + root_fields)
    )


def _merge_across_tiles(clusters: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Merge mutual nearest neighbours across all tiles, and close clusters with no neighbour below the highest cut."""
    coordinate_cols = "degrees(north) AS latitude", "degrees(east) AS longitude"
    centroids = clusters.selectExpr(
        "node AS id", "north", "east", "weight", "first_stop", *coordinate_cols
    )
    best_candidate = expr(
        f"min(IF(site.id != id AND cost < {max(cuts)}D, struct(cost, site), NULL)) AS offer"
    )
    nearest = (
        find_nearest_sites(centroids, centroids, k=2, metric=_MERGE_COST)
        .groupBy(*centroids.columns)
        .agg(best_candidate)
    )
    nearest = checkpoint_rows(
        nearest.selectExpr(*centroids.columns, "offer.cost", "offer.site AS other")
    )
    reverse_edges = nearest.selectExpr("id AS answering", "other.id AS wanted")
    paired = nearest.join(
        reverse_edges, expr("id = wanted AND other.id = answering"), "left"
    )

    def update_if_merged(column: str, merged_sql: str) -> str:
        return f"IF(answering IS NULL, {column}, {merged_sql}) AS {column}"

    weighted_mean_sql = (
        "({0} * weight + other.{0} * other.weight) / (weight + other.weight)"
    )
    return checkpoint_rows(
        paired.selectExpr(
            "id AS node",
            "CASE WHEN answering < id THEN 'merged' WHEN cost IS NULL THEN 'closed' ELSE 'open' END AS state",
            *(
                update_if_merged(axis, weighted_mean_sql.format(axis))
                for axis in ("north", "east")
            ),
            update_if_merged("weight", "weight + other.weight"),
            update_if_merged("first_stop", "least(first_stop, other.first_stop)"),
            "cost",
            "weight AS own_weight",
            "first_stop AS own_stop",
            "other.first_stop AS partner_stop",
            *(
                f"IF(answering < id AND cost < {cut}D, answering, id) AS root_{cut_no}"
                for cut_no, cut in enumerate(cuts)
            ),
        )
    )


@dataclass(frozen=True)
class WardTree:
    """A dendrogram of all merges below the highest of ``cuts``, from which the clustering at each cut is derived."""

    spots: Sized
    passes: list[DataFrame]
    cuts: tuple[float, ...]

    def _in_state(self, state: str) -> DataFrame:
        return reduce(DataFrame.union, self.passes).where(col("state") == state)

    def merges(self) -> DataFrame:
        """Return one row per merge, with each side's smallest stop id and size, the cost and the new centroid in degrees."""
        return self._in_state("merged").selectExpr(
            "first_stop",
            "IF(own_stop IS NULL OR partner_stop IS NULL, NULL, greatest(own_stop, partner_stop)) AS second_stop",
            "least(own_weight, weight - own_weight) AS smaller_size",
            "greatest(own_weight, weight - own_weight) AS larger_size",
            "cost",
            "degrees(north) AS latitude",
            "degrees(east) AS longitude",
        )

    def roots(self) -> DataFrame:
        """Return one row per distinct position and ``cut_no``, with its ``weight`` and its cluster's root ``node``."""
        root_cols = ", ".join(f"root_{cut_no}" for cut_no in range(len(self.cuts)))
        labels = self.spots.rows.selectExpr(
            *COORDINATE_COLUMNS,
            "weight",
            "node",
            f"explode(sequence(0, {len(self.cuts) - 1})) AS cut_no",
        )
        max_updates = self.spots.count * len(self.cuts)
        for pass_no, result in enumerate(self.passes, start=1):
            updates = result.selectExpr(
                "node", f"posexplode(array({root_cols})) AS (cut_no, root)"
            ).where("root != node")
            updates = Sized(updates, max_updates, max_updates * _MOVE_BYTES).join_side(
                updates
            )
            joined = labels.join(updates, ["node", "cut_no"], "left")
            labels = joined.selectExpr(
                *COORDINATE_COLUMNS, "weight", "coalesce(root, node) AS node", "cut_no"
            )
            if pass_no % _PASSES_PER_PLAN == 0:
                labels = checkpoint_rows(labels)
        return labels

    def labels(self) -> Sized:
        """Return each distinct position's ``cluster_id``, ``cluster_size`` and ``first_stop`` at the highest cut."""
        closed = self._in_state("closed").selectExpr(
            "node", "weight AS cluster_size", "first_stop", "north", "east"
        )
        clusters = with_global_index(
            closed, [asc_nulls_last("first_stop"), "north", "east"], "cluster_id"
        )
        roots = self.roots().where(col("cut_no") == self.cuts.index(max(self.cuts)))
        labels = clusters.attach_to(roots, ["node"]).select(
            *COORDINATE_COLUMNS, "cluster_id", "cluster_size", "first_stop"
        )
        return self.spots.like(labels)


def build_ward_tree(
    points: DataFrame,
    cuts: Sequence[float] = (THRESHOLD,),
    tile_clusters: int = TILE_CLUSTERS,
) -> WardTree:
    """Build the dendrogram of ``points`` up to the highest cut. Points with identical coordinates start as one cluster."""
    positions = deduplicate_positions(
        points, F.min("naptan_id").alias("first_stop")
    ).sortWithinPartitions(*COORDINATE_COLUMNS)
    positions = checkpoint_with_size(
        positions.withColumn("node", monotonically_increasing_id())
    )
    clusters = positions.rows.withColumns(
        {"north": radians("latitude"), "east": radians("longitude")}
    )
    count = positions.count
    passes = []
    is_stalled = False
    while True:
        if is_stalled:
            passes.append(_merge_across_tiles(clusters, cuts))
        else:
            passes.append(
                _merge_within_tiles(
                    clusters, count, tile_clusters, tuple(cuts), len(passes)
                )
            )
        clusters = passes[-1].where("state = 'open'")
        if not (remaining := clusters.count()):
            return WardTree(positions, passes, tuple(cuts))
        is_stalled = not is_stalled and remaining > (1 - _LEAST_PROGRESS) * count
        count = remaining


def ward(stops: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cluster the stops that have valid coordinates, adding ``cluster_id``, ``cluster_size`` and ``first_stop``."""
    points = filter_valid_points(stops)
    labels = build_ward_tree(points, [threshold]).labels()
    return labels.attach_to(points, COORDINATE_COLUMNS).select(
        *points.columns, "cluster_id", "cluster_size", "first_stop"
    )
