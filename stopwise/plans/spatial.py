"""Spatial queries: nearest-neighbour lookups, radius joins and station grouping."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators.enrich import recover_stops
from stopwise.operators.nearest import nearest_cluster
from stopwise.operators.nearly_nearest import nearly_nearest_cluster
from stopwise.operators.proximity import WALKING_KM, find_stop_pairs
from stopwise.operators.stations import group_stations
from stopwise.sources.tables import Tables


def nearest_cluster_for_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point the cluster of its nearest clustered stop, at any distance; unmatched points get nulls."""
    tables = Tables(spark, tables_dir)
    nearest = nearest_cluster(tables["probe_points"], tables["clustered_stops"]).drop(
        "latitude", "longitude"
    )
    return tables["probe_points"].select("point_id").join(nearest, "point_id", "left")


def approx_nearest_cluster(
    spark: SparkSession,
    tables_dir: str,
    slack_share: float = 0.1,
    slack_km: float = 0.02,
) -> DataFrame:
    """Assign each point the cluster of an approximate nearest stop, within a tolerance of the true nearest distance."""
    tables = Tables(spark, tables_dir)
    assigned = nearly_nearest_cluster(
        tables["probe_points"], tables["clustered_stops"], slack_share, slack_km
    )
    return assigned.selectExpr(
        "point_id",
        "cluster_id IS NOT NULL AS is_assigned",
        "nearest_stop AS near_stop",
        "cluster_id",
        "distance_km",
    )


def recover_unclustered_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a provisional cluster to each catalogued stop missing from the cluster table."""
    tables = Tables(spark, tables_dir)
    return recover_stops(tables["stops"], tables["clustered_stops"]).drop("copies")


def stop_pairs_within_radius(
    spark: SparkSession, tables_dir: str, radius_km: float = WALKING_KM
) -> DataFrame:
    """Find all pairs of stops within ``radius_km``, for identifying walking transfers and duplicate stops."""
    return find_stop_pairs(Tables(spark, tables_dir)["stops"], radius_km)


def station_groups(
    spark: SparkSession, tables_dir: str, radius_km: float = WALKING_KM
) -> DataFrame:
    """Group stop ids into stations: connected components of stops that share a name and lie within ``radius_km``."""
    return group_stations(Tables(spark, tables_dir)["stops"], radius_km)
