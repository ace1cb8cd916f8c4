"""Incremental assignment of new and moved stops to existing areas, without a full reclustering.

The map and the history reference cluster labels, so an area keeps its label and an unmoved stop keeps its area.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.operators.areas import centres
from stopwise.operators.catalogue import is_usable_stop
from stopwise.operators.enrich import labelled, exclude_stops
from stopwise.operators.nearest import nearest_cluster
from stopwise.operators.ward import THRESHOLD, ward
from stopwise.sources.workspace import checkpoint_rows

PLACED_STOP_SCHEMA = "naptan_id STRING, latitude DOUBLE, longitude DOUBLE, added_at TIMESTAMP_NTZ, cluster_id BIGINT, origin STRING"

_STOP_COLUMNS = ["naptan_id", *COORDINATE_COLUMNS, "added_at"]
_DATED_POSITION_SQL = "struct(added_at, latitude, longitude)"


def build_initial_placement(clustered_df: DataFrame) -> DataFrame:
    """Return one row per usable stop in a cluster table, with its lowest label and the origin 'stored'."""
    by_stop = labelled(clustered_df).where(is_usable_stop()).groupBy("naptan_id")
    deduplicated_df = by_stop.agg(
        expr("min(struct(cluster_id, latitude, longitude)) AS row")
    ).select("naptan_id", "row.*")
    undated_df = deduplicated_df.withColumn("added_at", lit(None).cast("timestamp_ntz"))
    return undated_df.selectExpr(*_STOP_COLUMNS, "cluster_id", "'stored' AS origin")


def get_stop_updates(placed_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return each stop's latest record if it supersedes ``placed_df``. Only unmoved stops keep their ``cluster_id``."""
    latest_df = (
        stops_df.where(is_usable_stop())
        .groupBy("naptan_id")
        .agg(expr(f"max({_DATED_POSITION_SQL}) AS offered"))
    )
    updates_df = latest_df.join(placed_df, "naptan_id", "left").where(
        f"offered > {_DATED_POSITION_SQL}"
    )
    is_unmoved = "offered.latitude = latitude AND offered.longitude = longitude"
    return updates_df.selectExpr(
        "naptan_id",
        "offered.*",
        f"IF({is_unmoved}, cluster_id, NULL) AS cluster_id",
        "origin",
    )


def next_cluster_label(placed_df: DataFrame, previous_df: DataFrame) -> int:
    """Return the first label above all those in ``placed_df`` and ``previous_df``, including unusable rows."""
    labels_df = placed_df.select("cluster_id").union(previous_df.select("cluster_id"))
    return labels_df.agg(expr("coalesce(max(cluster_id) + 1, 0)")).first()[0]


def place_stops(
    placed_df: DataFrame,
    updates_df: DataFrame,
    first_label: int,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Upsert the output of :func:`get_stop_updates` into a placement. New areas are numbered from ``first_label``.

    A new or moved stop is assigned to the area of its nearest placed stop (origin 'joined') if the Ward merge cost is
    below the threshold. The remaining stops are clustered separately into areas with new labels (origin 'founded').
    """
    assigned_df = checkpoint_rows(
        exclude_stops(placed_df, updates_df).unionByName(labelled(updates_df))
    )
    unassigned_df = updates_df.where("cluster_id IS NULL").select(*_STOP_COLUMNS)
    if unassigned_df.isEmpty():
        return assigned_df

    candidates_df = nearest_cluster(unassigned_df, assigned_df).join(
        centres(assigned_df), "cluster_id"
    )
    merge_cost = "sqrt(2 * points / (points + 1)) * radians(hypot(latitude - centre_latitude, longitude - centre_longitude))"
    matched_df = checkpoint_rows(
        candidates_df.where(expr(merge_cost) < threshold).selectExpr(
            *_STOP_COLUMNS, "cluster_id", "'joined' AS origin"
        )
    )

    unmatched_df = checkpoint_rows(exclude_stops(unassigned_df, matched_df))
    if unmatched_df.isEmpty():
        return assigned_df.unionByName(matched_df)
    new_label = f"cluster_id + {first_label} AS cluster_id"
    new_clusters_df = ward(unmatched_df, threshold).selectExpr(
        *_STOP_COLUMNS, new_label, "'founded' AS origin"
    )
    return assigned_df.unionByName(matched_df).unionByName(new_clusters_df)
