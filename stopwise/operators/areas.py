"""Cluster quality metrics: size, compactness, separation and stability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from stopwise.functions.geo import (
    COORDINATE_COLUMNS,
    distance_km,
    mean_coordinate,
    is_valid_position,
)
from stopwise.operators.enrich import cluster_membership, labelled
from stopwise.operators.nearest import find_nearest_sites
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.ward import build_ward_tree
from stopwise.sources.workspace import checkpoint_rows

SKEWED_ID_CLUSTER_THRESHOLD = 16

_CENTRE_COLUMNS = ["centre_latitude", "centre_longitude"]


def count_stops_per_label(
    points: DataFrame, label_col: str = "cluster_id"
) -> DataFrame:
    """Count the rows with a non-null stop id for each label, including noise."""
    return points.groupBy(label_col).agg(count("naptan_id").alias("stop_count"))


def centres(
    points: DataFrame, group_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Compute the point count (``points``) and centroid of each cluster."""
    means = (
        mean_coordinate(axis).alias(centre_col)
        for axis, centre_col in zip(COORDINATE_COLUMNS, _CENTRE_COLUMNS)
    )
    return points.groupBy(*group_cols).agg(count("*").alias("points"), *means)


def radii(points: DataFrame, group_cols: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Return :func:`centres` plus ``radius_km``, the mean distance to the centroid (null for single-point clusters)."""
    with_centroids = checkpoint_with_size(centres(points, group_cols)).attach_to(
        points.select(*group_cols, *COORDINATE_COLUMNS), group_cols
    )
    distance = when(
        col("points") > 1, distance_km(*COORDINATE_COLUMNS, *_CENTRE_COLUMNS)
    )
    return with_centroids.groupBy(*group_cols, "points", *_CENTRE_COLUMNS).agg(
        avg(distance).alias("radius_km")
    )


def summarise_radii(cluster_radii: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean, max and min radius to two decimals, or nulls if there are no radii."""
    return cluster_radii.agg(
        *(
            expr(f"round({statistic}(radius_km), 2) AS {statistic}_radius_km")
            for statistic in ("mean", "max", "min")
        )
    )


def compute_cluster_stats(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's stop count, point count, centroid and radius, keeping clusters with no valid position."""
    members = labelled(clustered)
    stats = count_stops_per_label(members).join(
        radii(members.where(is_valid_position())), "cluster_id", "left"
    )
    return stats.selectExpr(
        "cluster_id",
        "stop_count",
        "coalesce(points, 0) AS points",
        "centre_latitude AS latitude",
        "centre_longitude AS longitude",
        "radius_km",
    )


def compute_centroid_silhouette(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's mean centroid-based silhouette (-1 to 1) and count points closer to another centroid."""
    points = filter_valid_points(labelled(clustered))
    centroids = checkpoint_with_size(centres(points).drop("points"))
    sites = centroids.rows.toDF("cluster_id", *COORDINATE_COLUMNS).groupBy(
        *COORDINATE_COLUMNS
    )
    sites = sites.agg(expr("IF(count(*) = 1, min(cluster_id), NULL) AS sole_owner"))
    positions = points.groupBy("cluster_id", *COORDINATE_COLUMNS).agg(
        count("*").alias("weight")
    )
    positions = centroids.attach_to(positions, ["cluster_id"])
    positions = positions.withColumn(
        "own_km", distance_km(*COORDINATE_COLUMNS, *_CENTRE_COLUMNS)
    ).drop(*_CENTRE_COLUMNS)

    # k=2 is enough: at most one of the two nearest centroid positions belongs solely to the point's own cluster.
    nearest_other_km = expr(
        "min(IF(site.sole_owner <=> cluster_id, NULL, distance_km)) AS other_km"
    )
    distances = (
        find_nearest_sites(positions, sites, k=2)
        .groupBy(*positions.columns)
        .agg(nearest_other_km)
    )
    score_sql = "IF(other_km = own_km, 0D, try_divide(other_km - own_km, greatest(other_km, own_km)))"
    return distances.groupBy("cluster_id").agg(
        expr("sum(weight) AS points"),
        expr(f"sum(weight * {score_sql}) / sum(weight) AS mean_score"),
        expr("sum(IF(other_km < own_km, weight, 0)) AS misplaced"),
    )


def threshold_sweep(stops: DataFrame, thresholds_micro: Sequence[int]) -> DataFrame:
    """Summarise Ward cluster count, size and radius at each threshold (in microradians), building the tree once."""
    points = filter_valid_points(stops)
    tree = build_ward_tree(points, [threshold / 1e6 for threshold in thresholds_micro])
    members = checkpoint_with_size(tree.roots()).attach_to(
        points.select(*COORDINATE_COLUMNS), COORDINATE_COLUMNS
    )
    cuts = stops.sparkSession.range(len(thresholds_micro), numPartitions=1).selectExpr(
        "int(id) AS cut_no"
    )
    clusters = cuts.unionByName(
        radii(members, ["cut_no", "node"]), allowMissingColumns=True
    )
    threshold = lit(list(thresholds_micro))[col("cut_no")].alias("threshold_micro")
    return clusters.groupBy(threshold).agg(
        expr("count(node) AS cluster_count"),
        expr("count_if(points = 1) AS single_points"),
        expr("coalesce(max(points), 0) AS largest_size"),
        expr("avg(radius_km) AS mean_radius_km"),
    )


def _count_cluster_overlaps(
    stored: DataFrame, fresh: DataFrame, label_col: str, count_col: str
) -> DataFrame:
    return (
        stored.join(fresh, "naptan_id")
        .groupBy(label_col, "fresh_id")
        .agg(count("*").alias(count_col))
    )


def _count_cluster_splits(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return partial overlap counts for each stored cluster.

    ``partners`` sums to the number of fresh clusters it overlaps, and ``shared`` counts the ids shared with one of them.

    A placeholder id can appear in most clusters on both sides, so joining on it would approach a cross join. Stored
    clusters with the same set of skewed ids therefore share a fingerprint (``kind``), and those ids are joined once
    per fingerprint.
    """
    is_skewed = col("spread") > SKEWED_ID_CLUSTER_THRESHOLD
    regular_overlaps = _count_cluster_overlaps(
        stored.where(~is_skewed), fresh, "cluster_id", "shared"
    )
    skewed = stored.where(is_skewed)
    if skewed.isEmpty():
        return regular_overlaps.selectExpr("cluster_id", "1L AS partners", "shared")

    fingerprint = expr(
        "array(bit_xor(xxhash64(1, naptan_id)), bit_xor(xxhash64(2, naptan_id))) AS kind"
    )
    fingerprints = skewed.groupBy("cluster_id").agg(fingerprint)
    fingerprint_ids = (
        skewed.join(fingerprints, "cluster_id").select("kind", "naptan_id").distinct()
    )
    skewed_overlaps = _count_cluster_overlaps(fingerprint_ids, fresh, "kind", "common")
    fingerprint_stats = skewed_overlaps.groupBy("kind").agg(
        count("*").alias("partners"), F.max("common").alias("shared")
    )
    joined = regular_overlaps.join(fingerprints, "cluster_id", "left").join(
        skewed_overlaps, ["kind", "fresh_id"], "left"
    )
    adjusted_overlaps = joined.selectExpr(
        "cluster_id", "IF(common IS NULL, 1, 0)", "shared + coalesce(common, 0)"
    )
    return (
        fingerprints.join(fingerprint_stats, "kind")
        .drop("kind")
        .union(adjusted_overlaps)
    )


def compute_cluster_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """For each stored cluster, count the fresh clusters that contain its stop ids and find the largest overlap."""
    fresh = checkpoint_rows(
        cluster_membership(fresh).withColumnRenamed("cluster_id", "fresh_id")
    )
    clusters_per_id = fresh.groupBy("naptan_id").agg(count("*").alias("spread"))
    stored = checkpoint_rows(
        cluster_membership(stored).join(clusters_per_id, "naptan_id", "left")
    )
    combined = stored.unionByName(
        _count_cluster_splits(stored, fresh), allowMissingColumns=True
    )
    summary = combined.groupBy("cluster_id").agg(
        expr("count(naptan_id) AS stop_ids"),
        expr("count(spread) AS still_clustered"),
        expr("coalesce(sum(partners), 0) AS fresh_clusters"),
        expr("coalesce(max(shared), 0) AS best_overlap"),
    )
    return summary.withColumn("kept_share", expr("best_overlap / stop_ids"))
