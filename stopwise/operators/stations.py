"""Group stops into stations: stop ids that share a name and are within walking distance, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.operators.components import connected_components
from stopwise.operators.points import filter_valid_points
from stopwise.operators.proximity import WALKING_KM, find_linked_cells, with_grid_cell
from stopwise.operators.sizing import checkpoint_with_size


def group_stations(stops: DataFrame, radius_km: float = WALKING_KM) -> DataFrame:
    """Return each distinct stop id with its ``station_id`` (the smallest stop id in the station) and ``station_size``.

    Edges link stops to per-name grid cells and cells to each other, which avoids a pairwise join of same-name stops.
    """
    points = filter_valid_points(stops).where("naptan_id IS NOT NULL")
    named_stops = points.where("common_name IS NOT NULL").select(
        "naptan_id", "common_name", *COORDINATE_COLUMNS
    )
    stop_cells = with_grid_cell(named_stops, lit(radius_km), col("common_name")).drop(
        "common_name"
    )
    cell_links = find_linked_cells(
        checkpoint_with_size(stop_cells.drop("naptan_id").distinct())
    )
    edges = cell_links.selectExpr("'cell ' || cell", "'cell ' || other_cell").union(
        stop_cells.selectExpr("'cell ' || cell", "'stop ' || naptan_id").distinct()
    )
    stop_nodes = points.selectExpr(
        "naptan_id", "'stop ' || naptan_id AS node"
    ).distinct()
    members = stop_nodes.join(connected_components(edges), "node", "left")
    members = members.selectExpr("naptan_id", "coalesce(component, node) AS component")
    stations = members.groupBy("component").agg(
        F.min("naptan_id").alias("station_id"), count("*").alias("station_size")
    )
    return (
        checkpoint_with_size(stations)
        .attach_to(members, ["component"])
        .drop("component")
    )
