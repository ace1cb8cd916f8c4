"""Nearest-neighbour joins on the sphere, with no distance limit and no cross join.

Sites are sorted along a Z-order curve and indexed as a tree, in which each node covers a run of consecutive sites and
stores their bounding box. Points descend the tree using equi-joins. At each level, the first sites of a point's
candidate nodes give an upper bound on its search distance, and nodes whose box lies beyond that bound are pruned
(branch and bound, after Roussopoulos, Kelley and Vincent, 1995). The branching factor is fixed, so the work per point
is logarithmic in the number of sites, in both dense and sparse regions.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    nth_value,
    row_number,
    struct,
    xxhash64,
)

from stopwise.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    bounding_box_aggregates,
    chord,
    distance_km,
    vector_norm_sql,
    unit_vector,
    z_order,
)
from stopwise.operators.ordering import with_global_index
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import Sized, repartition_for_parallelism
from stopwise.sources.workspace import checkpoint_rows

MAX_CHILDREN = 32

_GRID_STEPS_PER_DEGREE = 5_000_000
_RUN_BYTES = 96
_CURVE_STRETCH = 1024


class DistanceMetric(NamedTuple):
    """A search metric. ``vector`` builds the x, y and z columns, which are prefixed with ``point_`` for query points.

    ``to_site`` is SQL for the distance to a site's vector, and ``to_box`` for the minimum distance to a bounding box
    (``low_x``, ``high_x`` and so on). ``exact`` ranks the final candidates, must give the same ordering, and is
    returned as the column ``name``.
    """

    vector: Callable[[], dict[str, Column]]
    to_site: str
    to_box: str
    exact: Callable[[], Column]
    name: str


GREAT_CIRCLE = DistanceMetric(
    unit_vector,
    vector_norm_sql("point_{axis} - {axis}"),
    vector_norm_sql(
        "greatest(low_{axis} - point_{axis}, point_{axis} - high_{axis}, 0)"
    ),
    lambda: distance_km(*COORDINATE_COLUMNS, "site.latitude", "site.longitude"),
    "distance_km",
)


def z_order_code() -> Column:
    """Return the Z-order (Morton) code of each row's coordinates."""
    return z_order(
        f"floor((latitude + 90) * {_GRID_STEPS_PER_DEGREE})",
        f"floor((longitude + 180) * {_GRID_STEPS_PER_DEGREE})",
    )


def _build_site_index(sites: DataFrame, metric: DistanceMetric = GREAT_CIRCLE) -> Sized:
    encoded_sites = sites.withColumns(
        {"site": struct(*sites.columns), "code": z_order_code(), **metric.vector()}
    )
    return with_global_index(
        encoded_sites.select("site", "code", *AXES), ["code", "site"], "node"
    )


def _runs(index: Sized, length: int, children: int) -> Sized:
    """Build an index level: one node per ``length`` consecutive sites, with its bounding box and first site's vector."""
    first_site = (expr(f"min_by({axis}, node) AS {axis}") for axis in AXES)
    runs = index.rows.groupBy(expr(f"node DIV {length} AS run")).agg(
        *bounding_box_aggregates(), *first_site
    )
    runs = runs.withColumns(
        {"node": col("run"), "parent": expr(f"run DIV {children}")}
    ).drop("run")
    num_runs = math.ceil(index.count / length)
    return Sized(runs, num_runs, num_runs * _RUN_BYTES)


def _materialize_index_level(index: Sized, length: int, children: int) -> Sized:
    runs = _runs(index, length, children)
    return runs.like(checkpoint_rows(runs.rows))


def _tighten_bound(
    candidates: DataFrame, point_keys: Sequence[str], k: int
) -> DataFrame:
    """Lower each point's ``bound`` to the distance of its ``k``-th nearest candidate site."""
    point_window = Window.partitionBy(*point_keys)
    if k == 1:
        kth_distance = F.min("to_site").over(point_window)
    else:
        full_window = point_window.orderBy("to_site").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_distance = nth_value("to_site", k).over(full_window)
    return candidates.withColumn("bound", least("bound", kth_distance))


def _should_descend(slack_share: float = 0.0, slack_km: float = 0.0) -> Column:
    """Return a predicate that keeps the nodes that may contain a site within the bound.

    With slack, a node must contain the best site so far, or possibly one that is nearer by more than the slack.
    """
    if not slack_share and not slack_km:
        return expr(f"to_box <= bound + {CHORD_TOLERANCE}")
    pruning_bound = chord(
        f"({2 * EARTH_RADIUS_KM}D * asin(least(bound / 2, 1)) - {slack_km}) / {1 + slack_share}"
    )
    return (col("to_box") <= pruning_bound + CHORD_TOLERANCE) | expr("to_site <= bound")


def _search_index(
    points: DataFrame,
    index: Sized,
    k: int,
    tie_breakers: Sequence[Column | str],
    descend_condition: Column,
    metric: DistanceMetric = GREAT_CIRCLE,
    runs: Callable[[Sized, int, int], Sized] = _runs,
) -> DataFrame:
    """Search the index top-down. ``points`` must have a ``bound`` distance known to contain at least ``k`` sites."""
    num_levels = math.ceil(math.log(max(index.count, 2), MAX_CHILDREN))
    children = math.ceil(max(index.count, 2) ** (1 / num_levels))
    num_top_nodes = max(math.ceil(index.count / children ** (num_levels - 1)), 1)

    # Every window's partition key starts with the same hash, so levels whose nodes are broadcast share one shuffle.
    input_columns = [name for name in points.columns if name != "bound"]
    point_keys = ["point_hash", *input_columns]
    vector = {f"point_{axis}": value for axis, value in metric.vector().items()}
    frontier = repartition_for_parallelism(
        points.withColumn("point_hash", xxhash64(*input_columns)), ["point_hash"]
    ).withColumns(vector)
    frontier = frontier.withColumn(
        "node", expr(f"explode(sequence(0L, {num_top_nodes - 1}))")
    )
    join_key = "node"
    for level in range(num_levels - 1, 0, -1):
        candidates = (
            frontier.join(runs(index, children**level, children).join_side(), join_key)
            .selectExpr(
                *point_keys,
                *vector,
                "bound",
                "node",
                f"{metric.to_site} AS to_site",
                f"{metric.to_box} AS to_box",
            )
            .where(f"to_box <= bound + {CHORD_TOLERANCE}")
        )
        retained = _tighten_bound(candidates, point_keys, k).where(descend_condition)
        frontier = retained.selectExpr(*point_keys, *vector, "bound", "node AS parent")
        join_key = "parent"

    leaves = index.join_side(
        index.rows.selectExpr("node", f"node DIV {children} AS parent", "site", *AXES)
    )
    pairs = frontier.join(leaves, join_key).where(
        f"{metric.to_site} <= bound + {CHORD_TOLERANCE}"
    )
    pairs = pairs.select(*point_keys, "site", metric.exact().alias(metric.name))
    rank = row_number().over(
        Window.partitionBy(*point_keys).orderBy(metric.name, *tie_breakers)
    )
    return (
        pairs.withColumn("place", rank)
        .where(col("place") <= k)
        .drop("place", "point_hash")
    )


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int = 1,
    tie_breakers: Sequence[str] = ("site",),
    metric: DistanceMetric = GREAT_CIRCLE,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, adding the struct ``site`` and, by default, ``distance_km``.

    The rows of ``points`` must be distinct, ``sites`` should have one row per position, and both need valid
    coordinates. Equal distances are ordered by ``tie_breakers``.
    """
    unbounded = points.withColumn("bound", lit(math.inf))
    return _search_index(
        unbounded,
        _build_site_index(sites, metric),
        k,
        tie_breakers,
        _should_descend(),
        metric,
    )


def knn_self_join(sites: DataFrame, k: int) -> DataFrame:
    """Like :func:`find_nearest_sites` with the sites as query points, so each is among its own ``k`` nearest.

    A site's immediate predecessors or successors on the Z-order curve give its search a tight initial bound.
    """
    index = _build_site_index(sites)
    window_sql = f"OVER (PARTITION BY node DIV {_CURVE_STRETCH} ORDER BY node)"

    def max_distance_sql(window_func: str) -> str:
        distances = (
            vector_norm_sql(
                f"{{axis}} - {window_func}({{axis}}, {offset}) {window_sql}"
            )
            for offset in range(1, k)
        )
        bounds = [
            "0D",
            *(f"coalesce({distance}, double('inf'))" for distance in distances),
        ]
        return f"array_max(array({', '.join(bounds)}))"

    bound = f"least({max_distance_sql('lag')}, {max_distance_sql('lead')}) AS bound"
    points = index.rows.selectExpr("site.latitude", "site.longitude", bound)
    return _search_index(points, index, k, ["site"], _should_descend())


class ClusterIndex:
    """A reusable spatial index of the stops that have a cluster and valid coordinates.

    For repeated searches, set ``keep_runs`` to cache the index levels instead of recomputing them from all stops.
    """

    def __init__(self, clustered: DataFrame, keep_runs: bool = False):
        preferred_stop = expr(
            "min(struct(naptan_id IS NULL AS has_no_id, naptan_id, cluster_id)) AS stop"
        )
        sites = (
            filter_valid_points(clustered)
            .where("cluster_id IS NOT NULL")
            .groupBy(*COORDINATE_COLUMNS)
            .agg(preferred_stop)
        )
        self._sites = _build_site_index(sites)
        self._runs = cache(_materialize_index_level) if keep_runs else _runs

    def nearest(
        self, points: DataFrame, slack_share: float = 0.0, slack_km: float = 0.0
    ) -> DataFrame:
        """Add the ``nearest_stop``, its ``cluster_id`` and ``distance_km`` to ``points``, which must be distinct.

        Ties are broken by smallest stop id, nulls last, and then by smallest cluster id. Points with invalid
        coordinates are dropped, and the result is empty if no stop qualifies. Slack allows a faster, approximate
        search: the stop may be further than the nearest by up to the fraction ``slack_share`` plus ``slack_km``.
        """
        unbounded = filter_valid_points(points).withColumn("bound", lit(math.inf))
        descend_condition = _should_descend(slack_share, slack_km)
        nearest = _search_index(
            unbounded, self._sites, 1, ["site.stop"], descend_condition, runs=self._runs
        )
        return nearest.select(
            *points.columns,
            expr("site.stop.naptan_id AS nearest_stop"),
            "site.stop.cluster_id",
            "distance_km",
        )


def nearest_cluster(
    points: DataFrame, clustered: DataFrame, **slack: float
) -> DataFrame:
    """Build an index and run a single :meth:`ClusterIndex.nearest` search."""
    return ClusterIndex(clustered).nearest(points, **slack)
