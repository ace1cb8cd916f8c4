"""Stop clustering (DBSCAN, k-means and Ward), parameter tuning, and metrics for the stored clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.functions.ids import has_stop_id
from stopwise.operators import areas, dbscan, hulls, kmeans, ward
from stopwise.operators.enrich import labelled
from stopwise.operators.points import filter_valid_points
from stopwise.operators.proximity import WALKING_KM
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows


def _read_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["stops"].select("naptan_id", *COORDINATE_COLUMNS)


def dbscan_stops(
    spark: SparkSession,
    tables_dir: str,
    radius_km: float = WALKING_KM,
    min_points: int = dbscan.MIN_POINTS,
) -> DataFrame:
    """Cluster the stops with DBSCAN, labelling isolated stops as noise."""
    return dbscan.dbscan(_read_stops(spark, tables_dir), radius_km, min_points)


def dbscan_radius_sweep(
    spark: SparkSession, tables_dir: str, radii_m: Sequence[int] = (150, 250, 350, 500)
) -> DataFrame:
    """Count DBSCAN clusters and noise points at each candidate radius, for tuning the radius."""
    return dbscan.radius_sweep(_read_stops(spark, tables_dir), radii_m)


def stop_core_distances(
    spark: SparkSession, tables_dir: str, min_points: int = dbscan.MIN_POINTS
) -> DataFrame:
    """Compute each stop's core distance: the smallest radius at which it is a DBSCAN core point."""
    return dbscan.with_core_distances(_read_stops(spark, tables_dir), min_points)


def kmeans_stops(
    spark: SparkSession, tables_dir: str, k: int = kmeans.AREAS, seed: int = kmeans.SEED
) -> DataFrame:
    """Group the stops into ``k`` clusters with k-means on unprojected latitude and longitude."""
    return kmeans.kmeans(_read_stops(spark, tables_dir), k, seed=seed)


def kmeans_elbow(
    spark: SparkSession, tables_dir: str, max_k: int = 20, seed: int = kmeans.SEED
) -> DataFrame:
    """Compute the k-means inertia for each k from 1 to ``max_k``, for choosing k by the elbow method."""
    return kmeans.compute_elbow_curve(
        _read_stops(spark, tables_dir), range(1, max_k + 1), seed
    )


def traffic_weighted_kmeans(
    spark: SparkSession, tables_dir: str, k: int = kmeans.AREAS, seed: int = kmeans.SEED
) -> DataFrame:
    """Cluster the stops with k-means, weighting each stop by its prediction count."""
    predictions = Tables(spark, tables_dir)["arrivals"].where(has_stop_id())
    weights = predictions.groupBy("naptan_id").agg(count("*").alias("weight"))
    weighted_stops = checkpoint_rows(
        filter_valid_points(_read_stops(spark, tables_dir))
        .distinct()
        .join(weights, "naptan_id")
    )
    return kmeans.kmeans(weighted_stops, k, "weight", seed)


def ward_merge_tree(
    spark: SparkSession, tables_dir: str, threshold: float = ward.THRESHOLD
) -> DataFrame:
    """Return the Ward dendrogram below ``threshold``, which can be cut into finer clusters without reclustering."""
    return ward.build_ward_tree(
        filter_valid_points(_read_stops(spark, tables_dir)), [threshold]
    ).merges()


def ward_threshold_sweep(
    spark: SparkSession,
    tables_dir: str,
    thresholds_micro: Sequence[int] = (250, 500, 1000, 2000),
) -> DataFrame:
    """Report Ward cluster count, size and radius at each candidate threshold, for tuning the threshold."""
    return areas.threshold_sweep(_read_stops(spark, tables_dir), thresholds_micro)


def recluster_drift(
    spark: SparkSession, tables_dir: str, threshold: float = ward.THRESHOLD
) -> DataFrame:
    """Measure how rerunning Ward clustering would split each stored cluster."""
    return areas.compute_cluster_drift(
        Tables(spark, tables_dir)["clustered_stops"],
        ward.ward(_read_stops(spark, tables_dir), threshold),
    )


def cluster_sizes_and_radii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the stop count, centroid and mean radius of each stored cluster."""
    return areas.compute_cluster_stats(Tables(spark, tables_dir)["clustered_stops"])


def cluster_radius_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum radius of the stored clusters, for comparison with a new clustering."""
    return areas.summarise_radii(
        areas.radii(
            filter_valid_points(labelled(Tables(spark, tables_dir)["clustered_stops"]))
        )
    )


def cluster_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the convex hull of each stored cluster's stops as a polygon."""
    return hulls.compute_convex_hulls(Tables(spark, tables_dir)["clustered_stops"])


def cluster_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each stored cluster's centroid-based silhouette score and count its stops closer to another centroid."""
    return areas.compute_centroid_silhouette(
        Tables(spark, tables_dir)["clustered_stops"]
    )
