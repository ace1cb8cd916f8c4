"""Block-partitioned DBSCAN that shuffles the points once for any number of radii.

Each spatial block is sent to a task with a halo of two radii, which is enough to identify the core points among the
block's own points and their neighbours. Blocks are clustered locally, and only clusters that cross a block boundary
are merged afterwards.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
)

from stopwise.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    unit_vector,
)
from stopwise.operators.components import connected_components, merge_roots
from stopwise.operators.sizing import (
    Sized,
    estimate_group_sizes,
    checkpoint_with_size,
    task_count_for_rows,
)
from stopwise.sources.workspace import materialize_as_parquet

# Block width in grid cubes. Each cube is two radii wide.
BLOCK_CUBES = 32
# Approximate limit on the pairs a task compares within one block's cubes. This also bounds the points per block.
MAX_BLOCK_PAIRS = 50_000_000
PAIRS_AT_ONCE = 500_000

_BLOCK = [f"block_{axis}" for axis in AXES]
_FULL_CUBE_ROWS = 4000

# (points, radii_km, min_points) -> cluster memberships.
MembershipFn = Callable[[Sized, Sequence[float], int], DataFrame]


def _reach(radius_km: float) -> float:
    """Return an upper bound on the unit-sphere chord distance between neighbours."""
    return (
        2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
        + CHORD_TOLERANCE
    )


def _haversine_km(origin: np.ndarray, target: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.sin(np.radians(target - origin) / 2) ** 2
    haversine = (
        hav_lat
        + np.cos(np.radians(origin[0])) * np.cos(np.radians(target[0])) * hav_lon
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _neighbour_pairs(block: pa.Table, radius_km: float) -> Iterator[np.ndarray]:
    """Yield the row indices of each unordered pair of distinct points within the radius, in bounded batches."""
    positions, vectors = (
        np.array([block[name].to_numpy() for name in names])
        for names in (COORDINATE_COLUMNS, AXES)
    )
    max_chord, width = _reach(radius_km), 1 << 20
    offsets = vectors - vectors.min(axis=1, keepdims=True)
    x, y, z = (offsets / max(max_chord, 2 * offsets.max() / width)).astype(np.int64)
    keys = (x * width + y) * width + z
    order = np.argsort(keys)
    keys, indices = keys[order], np.arange(len(order))
    # Cell keys are consecutive along z, so the adjacent cells that sort later fall into five contiguous ranges.
    for key_offset in (0, width, width**2 - width, width**2, width**2 + width):
        starts = np.maximum(np.searchsorted(keys, keys + key_offset - 1), indices + 1)
        sizes = np.searchsorted(keys, keys + key_offset + 1, "right") - starts
        cum_sizes = np.cumsum(sizes)
        for batch_start in range(0, cum_sizes[-1], PAIRS_AT_ONCE):
            pair_idx = np.arange(
                batch_start, min(batch_start + PAIRS_AT_ONCE, cum_sizes[-1])
            )
            point_idx = np.searchsorted(cum_sizes, pair_idx, "right")
            left, right = (
                order[point_idx],
                order[pair_idx + (starts + sizes - cum_sizes)[point_idx]],
            )
            is_close = (
                sum((axis[left] - axis[right]) ** 2 for axis in vectors) <= max_chord**2
            )
            left, right = left[is_close], right[is_close]
            yield np.column_stack([left, right])[
                _haversine_km(positions[:, left], positions[:, right]) <= radius_km
            ]


def _cluster_block(
    block: pa.Table, ids: np.ndarray, radius_km: float, min_points: int
) -> pa.Table:
    """Return memberships for the block's own points and core points with a cross-boundary neighbour (``at_edge``).

    Each component is labelled with the ``ids`` entry of one of its points.
    """
    weights, is_own = (block[name].to_numpy() for name in ("weight", "is_own"))
    neighbourhood_weights = weights.copy()
    for pairs in _neighbour_pairs(block, radius_km):
        np.add.at(neighbourhood_weights, pairs.ravel(), weights[pairs[:, ::-1]].ravel())
    is_core = neighbourhood_weights >= min_points
    at_edge = np.zeros(len(block), dtype=bool)

    roots = np.arange(len(block))
    border_pairs = [np.zeros((0, 2), np.int64)]
    for pairs in _neighbour_pairs(block, radius_km):
        (left_own, right_own), (left_core, right_core) = (
            is_own[pairs].T,
            is_core[pairs].T,
        )
        roots = merge_roots(
            roots, pairs[left_core & right_core & (left_own | right_own)]
        )
        at_edge[pairs[left_own != right_own]] = True
        border_pairs += [
            pairs[left_own & ~left_core & right_core],
            pairs[right_own & ~right_core & left_core, ::-1],
        ]
    at_edge &= is_core
    border_idx, adjacent_idx = np.concatenate(border_pairs).T
    border_idx, adjacent_idx = np.unique([border_idx, roots[adjacent_idx]], axis=1)

    core_idx = np.flatnonzero(is_core & (is_own | at_edge))
    non_core_idx = np.flatnonzero(is_own & ~is_core)
    row_idx = np.concatenate([core_idx, border_idx, non_core_idx])
    components = [
        ids[roots[core_idx]],
        ids[adjacent_idx],
        pa.nulls(len(non_core_idx), pa.int64()),
    ]
    return pa.table(
        {name: block[name].take(row_idx) for name in block.column_names}
        | {
            "radius_km": np.full(len(row_idx), radius_km),
            "is_core": is_core[row_idx],
            "at_edge": at_edge[row_idx],
        }
        | {"component": pa.chunked_array(components, pa.int64()).combine_chunks()}
    )


def _assign_to_blocks(points: DataFrame, radius_km: float) -> DataFrame:
    """Assign each point to its own block (``is_own``) and to any block whose halo contains it.

    ``is_shared`` marks points that are assigned to more than one block.
    """
    halo = 2 * _reach(radius_km)
    block_width = BLOCK_CUBES * halo
    is_own = lit(True)
    is_shared = lit(False)
    for name, value in zip(_BLOCK, unit_vector().values()):
        first = floor((value - halo) / block_width)
        last = floor((value + halo) / block_width)
        points = points.withColumn(name, explode(sequence(first, last)))
        is_own &= col(name) == floor(value / block_width)
        is_shared |= first != last
    return points.withColumns({"is_own": is_own, "is_shared": is_shared})


def _find_skewed_blocks(points: DataFrame, radius_km: float) -> DataFrame:
    """Return the blocks whose estimated pair count, including the halo, is too large for one task."""
    cubes = {
        axis: floor(value / (2 * _reach(radius_km)))
        for axis, value in unit_vector().items()
    }
    sizes = estimate_group_sizes(
        _assign_to_blocks(points, radius_km).withColumns(cubes),
        [*_BLOCK, *AXES],
        _FULL_CUBE_ROWS,
    )
    blocks = sizes.groupBy(*_BLOCK).agg(expr("sum(pow(group_rows, 2)) AS pairs"))
    return blocks.where(col("pairs") > MAX_BLOCK_PAIRS).drop("pairs")


def fits_in_blocks(points: DataFrame, radius_km: float) -> bool:
    """Return whether every block fits in one task. This is an estimate that affects cost but never the result."""
    return _find_skewed_blocks(points, radius_km).isEmpty()


def _cluster_skewed_blocks(
    assigned: DataFrame,
    radii_km: Sequence[float],
    min_points: int,
    membership_fn: MembershipFn,
) -> DataFrame:
    """Cluster all skewed blocks as one region distributed over many tasks, with output like :func:`_cluster_block`.

    Component ids are negative so that they cannot collide with those of the other blocks.
    """
    points = assigned.groupBy(*assigned.drop(*_BLOCK, "is_own").columns).agg(
        expr("any(is_own) AS is_own")
    )
    memberships = membership_fn(checkpoint_with_size(points), radii_km, min_points)
    components = memberships.where("is_core").select("component").distinct()
    component_ids = checkpoint_with_size(
        components.withColumn("number", -1 - monotonically_increasing_id())
    )
    memberships = component_ids.attach_to(memberships, ["component"], "left")
    return memberships.withColumns(
        {"component": col("number"), "at_edge": expr("is_core AND is_shared")}
    )


def memberships_by_blocks(
    points: Sized,
    radii_km: Sequence[float],
    min_points: int,
    skew_fallback: MembershipFn,
) -> DataFrame:
    """Add ``radius_km``, ``is_core`` and ``component`` to the points, for every radius.

    A core point has one row. A non-core point has one row with a null component, plus rows for adjacent components.
    ``skew_fallback`` is used only for blocks that are too large for one task.
    """
    input_columns = points.rows.columns
    assigned = _assign_to_blocks(points.rows, max(radii_km))
    skewed_memberships = None
    if not fits_in_blocks(points.rows, max(radii_km)):
        skewed_blocks = checkpoint_with_size(
            _find_skewed_blocks(points.rows, max(radii_km))
        )
        skewed_memberships = _cluster_skewed_blocks(
            skewed_blocks.attach_to(assigned, _BLOCK, "left_semi"),
            radii_km,
            min_points,
            skew_fallback,
        )
        assigned = skewed_blocks.attach_to(assigned, _BLOCK, "left_anti")
    num_tasks = task_count_for_rows(assigned.sparkSession, points.count * len(radii_km))
    assigned = assigned.drop("is_shared").repartition(num_tasks, *_BLOCK)
    assigned = assigned.withColumns(
        {"spot_no": monotonically_increasing_id(), **unit_vector()}
    )

    output_types = dict(points.rows.dtypes) | {
        "radius_km": "double",
        "component": "bigint",
    }
    output_types |= dict.fromkeys(("is_core", "is_own", "at_edge"), "boolean")

    def cluster_all_radii(block: pa.Table) -> pa.Table:
        ids = block["spot_no"].to_numpy() * len(radii_km)
        tables = (
            _cluster_block(block, ids + radius_idx, radius, min_points)
            for radius_idx, radius in enumerate(radii_km)
        )
        return pa.concat_tables(tables).select(list(output_types))

    memberships = assigned.groupBy(*_BLOCK).applyInArrow(
        cluster_all_radii, ", ".join(map(" ".join, output_types.items()))
    )
    memberships = materialize_as_parquet(
        memberships
        if skewed_memberships is None
        else memberships.union(skewed_memberships.select(list(output_types)))
    )
    # Window partitions stay small: a point lies in the halo of at most eight blocks.
    min_component = (
        F.min("component")
        .over(Window.partitionBy("radius_km", *COORDINATE_COLUMNS))
        .alias("chosen")
    )
    edges = (
        memberships.where("at_edge")
        .select(min_component, "component")
        .where("chosen != component")
        .distinct()
    )
    global_components = checkpoint_with_size(
        connected_components(edges).toDF("component", "whole")
    )
    merged = global_components.attach_to(
        memberships.where("is_own"), ["component"], "left"
    )
    return merged.select(
        *input_columns,
        "radius_km",
        "is_core",
        coalesce("whole", "component").alias("component"),
    )
