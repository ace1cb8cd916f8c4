"""Approximate nearest-neighbour search for assigning large numbers of points to clusters without shuffling them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, when

from stopwise.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    COORDINATE_COLUMNS,
    distance_km,
    unit_vector,
    is_valid_position,
)
from stopwise.operators.enrich import labelled
from stopwise.operators.nearest import z_order_code, nearest_cluster
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import checkpoint_with_size

_BRANCHING_FACTOR = 8
_POINT_BATCH_SIZE = 2048
_STOP_STRUCT_TYPE = (
    "STRUCT<naptan_id: STRING, cluster_id: BIGINT, latitude: DOUBLE, longitude: DOUBLE>"
)


def _levels(sites: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Build the index levels from the top down to the leaves, as (sites per node, box minima, box maxima)."""
    levels = [(1, sites, sites)]
    while len(levels[0][1]) > _BRANCHING_FACTOR:
        node_size, low, high = levels[0]
        starts = np.arange(0, len(low), _BRANCHING_FACTOR)
        levels.insert(
            0,
            (
                node_size * _BRANCHING_FACTOR,
                np.minimum.reduceat(low, starts),
                np.maximum.reduceat(high, starts),
            ),
        )
    return levels


def _search_approx_nearest(
    points: np.ndarray, levels: list, slack_share: float, slack_km: float
) -> np.ndarray:
    """Return the index of each point's best site, pruning nodes that cannot improve on it by more than the slack."""
    sites = levels[-1][1]
    best_site = np.zeros(len(points), dtype=np.int64)
    best_distance = np.full(len(points), np.inf)
    point_ids = np.arange(len(points))
    nodes = best_site.copy()
    for node_size, low, high in levels:
        point_ids = np.repeat(point_ids, _BRANCHING_FACTOR)
        nodes = (
            nodes[:, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
        ).ravel()
        point_ids = point_ids[nodes < len(low)]
        nodes = nodes[nodes < len(low)]
        queries = points[point_ids]
        first_site_distance = np.linalg.norm(queries - sites[nodes * node_size], axis=1)
        np.minimum.at(best_distance, point_ids, first_site_distance)
        is_best = first_site_distance == best_distance[point_ids]
        best_site[point_ids[is_best]] = nodes[is_best] * node_size
        half_angle = (
            np.arcsin(np.minimum(best_distance / 2, 1))
            - slack_km / (2 * EARTH_RADIUS_KM)
        ) / (1 + slack_share)
        should_descend = (
            np.linalg.norm(queries - queries.clip(low[nodes], high[nodes]), axis=1)
            <= 2 * np.sin(half_angle)[point_ids]
        )
        point_ids = point_ids[should_descend]
        nodes = nodes[should_descend]
    return best_site


def nearly_nearest_cluster(
    points: DataFrame, clustered: DataFrame, slack_share: float, slack_km: float
) -> DataFrame:
    """Add each point's approximate ``nearest_stop`` among clustered stops, its ``cluster_id`` and exact ``distance_km``.

    The stop is further than the nearest by at most the fraction ``slack_share`` plus ``slack_km``, and identical
    positions get the same stop. All three columns are null for invalid coordinates, or if no stop qualifies. If the
    stops are small enough, they are broadcast and searched map-side. Otherwise the search falls back to joins.
    """
    stops = filter_valid_points(labelled(clustered)).selectExpr(
        "naptan_id", "bigint(cluster_id)", *COORDINATE_COLUMNS
    )
    sites = checkpoint_with_size(
        stops.withColumns({"code": z_order_code(), **unit_vector()})
    )
    if not sites.is_small or not sites.count:
        matches = nearest_cluster(
            points.select(*COORDINATE_COLUMNS).distinct(),
            stops,
            slack_share=slack_share,
            slack_km=slack_km,
        )
        return checkpoint_with_size(matches).attach_to(
            points, COORDINATE_COLUMNS, "left"
        )

    table = sites.rows.toArrow().sort_by(
        [(name, "ascending") for name in ("code", *stops.columns)]
    )
    broadcast_table = points.sparkSession.sparkContext.broadcast(table)

    @arrow_udf(_STOP_STRUCT_TYPE)
    def find_nearest_stop(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        levels = _levels(
            np.column_stack([broadcast_table.value[axis].to_numpy() for axis in AXES])
        )
        stop_structs = (
            broadcast_table.value.drop_columns(["code", *AXES])
            .to_struct_array()
            .combine_chunks()
        )
        for axes in batches:
            vectors = np.column_stack([axis.to_numpy() for axis in axes])
            for chunk in np.split(
                vectors, range(_POINT_BATCH_SIZE, len(vectors), _POINT_BATCH_SIZE)
            ):
                yield stop_structs.take(
                    _search_approx_nearest(chunk, levels, slack_share, slack_km)
                )

    # Invalid positions use the first stop's position as a placeholder, and their results are then set to null.
    is_valid = is_valid_position()
    vector = (
        when(is_valid, value).otherwise(table[axis][0].as_py())
        for axis, value in unit_vector().items()
    )
    return points.withColumn("stop", when(is_valid, find_nearest_stop(*vector))).select(
        *points.columns,
        expr("stop.naptan_id AS nearest_stop"),
        "stop.cluster_id",
        distance_km(*COORDINATE_COLUMNS, "stop.latitude", "stop.longitude").alias(
            "distance_km"
        ),
    )
