"""Jobs that cluster the stop catalogue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from stopwise.functions.geo import COORDINATE_COLUMNS, is_invalid_position
from stopwise.operators import areas
from stopwise.operators.dbscan import NOISE_LABEL, dbscan, dbscan_labels
from stopwise.operators.kmeans import kmeans
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import run_concurrently
from stopwise.operators.ward import ward, build_ward_tree
from stopwise.sources.published import publish
from stopwise.sources.schemas import STOP_COLUMNS
from stopwise.sources.tables import Tables, cluster_table
from stopwise.sources.workspace import checkpoint_rows, resolve_output_folder

CLUSTERING_METHODS = {"ward": ward, "dbscan": dbscan, "kmeans": kmeans}

log = logging.getLogger(__name__)


def rebuild_cluster_table(
    stops: DataFrame, output: str, method: str = "ward", **params: float
) -> DataFrame:
    """Cluster ``stops`` and atomically overwrite ``clustered_stops``. On failure, the previous table is preserved.

    Rows without valid coordinates are written to ``unplaced_stops``. ``params`` are passed to the clustering method.
    """
    clustered = checkpoint_rows(
        CLUSTERING_METHODS[method](stops.select(*STOP_COLUMNS), **params)
    )
    publish(stops.where(is_invalid_position()), f"{output}/unplaced_stops")
    table = cluster_table(stops.sparkSession, output)
    table.replace(clustered)
    log.info("Wrote %d rows to %s", clustered.count(), table.root)
    return clustered


def cluster_stops_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    method: str = "ward",
    **params: float,
) -> DataFrame:
    """Cluster all catalogue stops into areas (Ward's method by default) and overwrite the cluster table."""
    return rebuild_cluster_table(
        Tables(spark, tables_dir)["stops"],
        resolve_output_folder(spark, output),
        method,
        **params,
    )


def clustering_study_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compare DBSCAN, k-means and Ward clustering on the catalogue and return a one-row summary.

    Writes each point with its three labels to ``labelled_points``, and stop counts per label to ``dbscan_sizes``.
    """
    output = resolve_output_folder(spark, output)
    points = filter_valid_points(
        Tables(spark, tables_dir)["stops"].select(*STOP_COLUMNS)
    )
    kmeans_result, dbscan_result, ward_result = run_concurrently(
        spark,
        lambda: kmeans(points),
        lambda: dbscan_labels(points),
        lambda: build_ward_tree(points).labels(),
    )
    labelled = kmeans_result.selectExpr(*STOP_COLUMNS, "cluster_id AS kmeans_id")
    for labels, label_col in ((dbscan_result, "dbscan_id"), (ward_result, "ward_id")):
        labelled = labels.attach_to(labelled, COORDINATE_COLUMNS).selectExpr(
            *labelled.columns, f"cluster_id AS {label_col}"
        )
    labelled = publish(labelled, f"{output}/labelled_points").read()
    publish(
        areas.count_stops_per_label(labelled, "dbscan_id"), f"{output}/dbscan_sizes"
    )

    counts = labelled.agg(
        expr("count(*) AS points"),
        expr("count(DISTINCT dbscan_id) AS dbscan_labels"),
        expr(f"count_if(dbscan_id = {NOISE_LABEL}) AS dbscan_noise"),
        expr("count(DISTINCT kmeans_id) AS kmeans_labels"),
        expr("count(DISTINCT ward_id) AS ward_labels"),
    )
    radius_stats = (
        areas.summarise_radii(areas.radii(labelled, ["ward_id"]))
        .select(struct("*"))
        .scalar()
    )
    return counts.withColumn("radii", radius_stats).select(*counts.columns, "radii.*")
