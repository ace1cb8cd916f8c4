"""DBSCAN using great-circle distance, exact at any density.

Points are clustered block by block. Blocks too dense for one task fall back to a grid-based algorithm, which needs
more shuffles but never enumerates the point pairs within a dense region.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.operators.components import connected_components
from stopwise.operators.dbscan_blocks import memberships_by_blocks
from stopwise.operators.nearest import knn_self_join
from stopwise.operators.ordering import with_global_index
from stopwise.operators.points import filter_valid_points, deduplicate_positions
from stopwise.operators.proximity import (
    WALKING_KM,
    find_linked_cells,
    with_grid_cell,
    neighbours,
)
from stopwise.operators.sizing import Sized, checkpoint_with_size, total_bytes
from stopwise.sources.workspace import checkpoint_rows, materialize_as_parquet

MIN_POINTS = 4
NOISE_LABEL = -1

_LOCATION_KEY = ["layer", *COORDINATE_COLUMNS]


def _mark_core_points(spots: DataFrame, min_points: int) -> Sized:
    """Add ``is_core`` to positions that have been assigned a grid cell.

    All points in a cell with at least ``min_points`` points are core points. Neighbours are counted only for positions
    in sparse cells. Few of those can lie within range of any one position, so the number of pairs stays linear.
    """
    positions = checkpoint_with_size(spots)
    sparse_cells = (
        positions.rows.groupBy("cell")
        .agg(F.sum("weight").alias("total"))
        .where(f"total < {min_points}")
    )
    sparse_positions = positions.like(sparse_cells).attach_to(
        positions.rows, ["cell"], "left_semi"
    )
    neighbour_counts = (
        neighbours(sparse_positions, positions)
        .groupBy(*_LOCATION_KEY)
        .agg(F.sum("other_weight").alias("around"))
    )
    with_counts = positions.rows.join(
        positions.join_side(neighbour_counts), _LOCATION_KEY, "left"
    )
    flagged = with_counts.withColumn(
        "is_core", expr(f"around IS NULL OR around >= {min_points}")
    ).drop("around")
    return Sized(checkpoint_rows(flagged), positions.count, positions.size_bytes)


def _label_core_components(flagged: Sized) -> DataFrame:
    """Return the core positions, each labelled with its connected ``component`` in the core neighbour graph."""
    components = connected_components(
        find_linked_cells(flagged, "is_core")
    ).withColumnRenamed("node", "cell")
    cores = flagged.like(components).attach_to(
        flagged.rows.where("is_core"), ["cell"], "left"
    )
    return cores.withColumn("component", coalesce("component", "cell"))


def _memberships_by_cells(
    spots: Sized, radii_km: Sequence[float], min_points: int
) -> DataFrame:
    """Compute the same result as :func:`memberships_by_blocks` at any density. Each radius is a layer of one job."""
    per_radius = spots.rows.withColumn("radius_km", explode(lit(list(radii_km))))
    flagged = _mark_core_points(
        with_grid_cell(per_radius, col("radius_km"), col("radius_km")), min_points
    )
    cores = _label_core_components(flagged)
    non_cores = flagged.rows.where("NOT is_core")
    join_keys = ["layer", "other_latitude", "other_longitude"]
    core_components = flagged.join_side(
        cores.select(*_LOCATION_KEY, "component").toDF(*join_keys, "component")
    )
    borders = neighbours(non_cores, flagged, among="is_core").join(
        core_components, join_keys
    )
    columns = [*per_radius.columns, "is_core", "component"]
    unassigned = non_cores.withColumn("component", lit(None))
    return materialize_as_parquet(
        cores.select(columns)
        .union(borders.select(columns))
        .union(unassigned.select(columns))
    )


def _compute_memberships(
    spots: DataFrame, radii_km: Sequence[float], min_points: int
) -> tuple[Sized, DataFrame]:
    """Return the positions with size statistics, and the components they belong to or border at each radius."""
    materialized, radii_km = materialize_as_parquet(spots), [
        float(radius) for radius in radii_km
    ]
    sized = Sized(
        materialized, *materialized.agg(count("*"), total_bytes(materialized)).first()
    )
    return sized, memberships_by_blocks(
        sized, radii_km, min_points, _memberships_by_cells
    )


def dbscan_labels(
    points: DataFrame, radius_km: float = WALKING_KM, min_points: int = MIN_POINTS
) -> Sized:
    """Return the ``point_role`` and ``cluster_id`` of each distinct position in ``points``.

    A point counts as its own neighbour and the radius is inclusive. Clusters are numbered from 0 by their first core
    point, ordered by stop id, latitude and longitude. A border point takes the lowest cluster id of its core neighbours.
    """
    positions, members = _compute_memberships(
        deduplicate_positions(points, F.min("naptan_id").alias("naptan_id")),
        [radius_km],
        min_points,
    )
    first_point = expr(
        "min(struct(naptan_id IS NULL AS has_no_id, naptan_id, latitude, longitude)) AS first_point"
    )
    clusters = with_global_index(
        members.where("is_core").groupBy("component").agg(first_point),
        ["first_point"],
        "cluster_id",
    )
    cores, non_cores = (
        clusters.attach_to(
            members.where(condition).select(*COORDINATE_COLUMNS, "component"),
            ["component"],
            "left",
        )
        for condition in ("is_core", "NOT is_core")
    )
    non_cores = non_cores.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("cluster_id").alias("lowest")
    )
    non_cores = non_cores.selectExpr(
        *COORDINATE_COLUMNS,
        "IF(lowest IS NULL, 'noise', 'border')",
        f"coalesce(lowest, {NOISE_LABEL})",
    )
    return positions.like(
        cores.selectExpr(
            *COORDINATE_COLUMNS, "'core' AS point_role", "cluster_id"
        ).union(non_cores),
        extra_columns=1,
    )


def dbscan(
    stops: DataFrame, radius_km: float = WALKING_KM, min_points: int = MIN_POINTS
) -> DataFrame:
    """Cluster the stops with valid coordinates, adding ``point_role`` and ``cluster_id``. Noise is labelled -1."""
    points = filter_valid_points(stops)
    labels = dbscan_labels(points, radius_km, min_points)
    return labels.attach_to(points, COORDINATE_COLUMNS).select(
        *points.columns, "point_role", "cluster_id"
    )


def radius_sweep(
    stops: DataFrame, radii_m: Sequence[int], min_points: int = MIN_POINTS
) -> DataFrame:
    """Count clusters and core, border and noise points for several radii in a single job."""
    exploded_radii = expr(
        f"explode(array({', '.join(str(int(radius)) for radius in set(radii_m))})) AS radius_m"
    )
    radii_km = {int(radius) / 1000 for radius in radii_m}
    _, members = _compute_memberships(
        deduplicate_positions(filter_valid_points(stops)), sorted(radii_km), min_points
    )
    members = members.withColumn("radius_m", expr("int(rint(radius_km * 1000))"))

    core_counts = (
        members.where("is_core")
        .groupBy("radius_m", "component")
        .agg(F.sum("weight").alias("core"))
    )
    border_memberships = members.where("NOT is_core AND component IS NOT NULL")
    borders = border_memberships.selectExpr(
        "radius_m", *COORDINATE_COLUMNS, "weight AS border"
    ).distinct()
    non_cores = members.where("component IS NULL").selectExpr(
        "radius_m", "weight AS outsider"
    )
    combined = stops.sparkSession.range(1).select(exploded_radii)
    for df in (core_counts, borders, non_cores):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("radius_m").agg(
        expr("count(core) AS cluster_count"),
        expr("coalesce(sum(core), 0) AS core_points"),
        expr("coalesce(sum(border), 0) AS border_points"),
        expr("coalesce(sum(outsider), 0) - coalesce(sum(border), 0) AS noise_points"),
        expr("coalesce(max(core), 0) AS largest_core"),
    )


def with_core_distances(stops: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Add ``core_km``, the smallest radius at which a stop is a core point, or null if there are too few points."""
    points = filter_valid_points(stops)
    nearest = knn_self_join(deduplicate_positions(points), min_points)
    cumulative_weight = F.sum("site.weight").over(
        Window.partitionBy(*COORDINATE_COLUMNS).orderBy("distance_km")
    )
    candidates = nearest.withColumn("reached", cumulative_weight).where(
        f"reached >= {min_points}"
    )
    core_distances = candidates.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("distance_km").alias("core_km")
    )
    return (
        checkpoint_with_size(core_distances)
        .attach_to(points, COORDINATE_COLUMNS, "left")
        .select(*points.columns, "core_km")
    )
