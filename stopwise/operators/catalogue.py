"""Deduplicate, upsert and version the append-only stop catalogue, and reconcile it with the cluster table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from stopwise.functions.colors import name_color
from stopwise.functions.geo import COORDINATE_COLUMNS, is_valid_position
from stopwise.functions.ids import is_catalogue_id, has_stop_id
from stopwise.operators.enrich import labelled
from stopwise.operators.points import filter_valid_points

# Stop attributes. The field order breaks ties between rows with the same timestamp.
_STOP_DETAILS_SQL = "struct(latitude, longitude, common_name)"


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_repeated_ids(stops: DataFrame) -> DataFrame:
    """Drop all rows with a duplicated id, including the first occurrence. Null ids are treated as equal."""
    value_cols = [name for name in stops.columns if name != "naptan_id"]
    per_id = stops.groupBy("naptan_id").agg(
        count("*").alias("copies"), any_value(struct(*value_cols)).alias("only")
    )
    return (
        per_id.where("copies = 1").select("naptan_id", "only.*").select(stops.columns)
    )


def is_usable_stop() -> Column:
    """Return true for rows with a valid stop id and coordinates. Never null, so it is safe to negate."""
    return (is_catalogue_id() & is_valid_position()).eqNullSafe(True)


def upsert_stops(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest row per id across both inputs, with its ``change`` type relative to ``current``.

    Rows are ordered by ``as_of``. Ties go to the greatest details struct, so the result is independent of merge order.
    """
    candidates = _union_by_name(current.withColumn("is_current", lit(True)), updates)
    version_sql = f"struct(as_of, {_STOP_DETAILS_SQL} AS details)"
    latest = candidates.groupBy("naptan_id").agg(
        expr(f"max({version_sql}) AS winner"),
        expr(f"max(IF(is_current, {version_sql}, NULL)) AS holder"),
    )
    return latest.selectExpr(
        "naptan_id",
        "winner.details.common_name",
        "winner.details.latitude",
        "winner.details.longitude",
        "winner.as_of",
        """CASE WHEN holder IS NULL THEN 'inserted'
                WHEN winner.details = holder.details THEN 'unchanged'
                ELSE 'updated' END AS change""",
    )


def build_stop_versions(stops: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stop, starting a new version whenever its name or position changes.

    Rows are first deduplicated per id and catalogue run, which bounds the window partition size even for skewed ids.
    """
    per_run = (
        stops.where(is_catalogue_id())
        .groupBy("naptan_id", "added_at")
        .agg(expr(f"max({_STOP_DETAILS_SQL}) AS details"))
    )
    window = Window.partitionBy("naptan_id").orderBy("added_at")
    changes = per_run.withColumn("before", lag("details").over(window)).where(
        "NOT details <=> before"
    )
    return changes.select(
        "naptan_id",
        row_number().over(window).alias("version_no"),
        "details.common_name",
        "details.latitude",
        "details.longitude",
        col("added_at").alias("valid_from"),
        lead("added_at").over(window).alias("valid_to"),
    )


def _count_rows_per_id(
    arrivals: DataFrame, stops: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Count the rows per stop id in each table, using one aggregation instead of two outer joins."""
    combined = _union_by_name(
        arrivals.selectExpr("naptan_id", "true AS from_feed", "pulled_at"),
        stops.selectExpr("naptan_id", "true AS from_catalogue"),
        clustered.selectExpr("naptan_id", "true AS from_clusters", "cluster_id"),
    )
    return combined.groupBy("naptan_id").agg(
        expr("count(from_feed) AS feed_rows"),
        expr("count(from_catalogue) AS catalogue_rows"),
        expr("count(from_clusters) AS cluster_rows"),
        expr("count(cluster_id) AS labelled_rows"),
        expr("max(pulled_at) AS last_seen"),
    )


def compute_stop_coverage(
    arrivals: DataFrame, stops: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Report which tables contain each stop id, along with its feed row count and when it was last seen."""
    per_id = _count_rows_per_id(arrivals, stops, clustered).where(
        "naptan_id IS NOT NULL"
    )
    return per_id.selectExpr(
        "naptan_id",
        "feed_rows > 0 AS in_feed",
        "catalogue_rows > 0 AS in_catalogue",
        "labelled_rows > 0 AS in_clusters",
        "feed_rows",
        "last_seen",
    )


def compute_table_sizes(
    arrivals: DataFrame, stops: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Count the rows and distinct stop ids in the three tables and the lookup backlog, scanning each table once."""
    is_in_backlog = has_stop_id() & expr("feed_rows > 0 AND catalogue_rows = 0")
    per_id = _count_rows_per_id(arrivals, stops, clustered).withColumn(
        "backlog_rows", is_in_backlog.cast("bigint")
    )
    count_cols = {
        "arrivals": "feed_rows",
        "stops": "catalogue_rows",
        "clustered_stops": "cluster_rows",
        "backlog": "backlog_rows",
    }
    size_exprs = (
        f"struct('{dataset}' AS dataset, coalesce(sum({count_col}), 0) AS row_count, "
        f"count_if({count_col} > 0 AND naptan_id IS NOT NULL) AS stop_ids)"
        for dataset, count_col in count_cols.items()
    )
    return per_id.agg(expr(f"array({', '.join(size_exprs)}) AS sizes")).selectExpr(
        "inline(sizes)"
    )


def find_stale_stops(stops: DataFrame, clustered: DataFrame) -> DataFrame:
    """Find the ids that differ between the cluster table and the catalogue: unclustered, retired, moved or renamed."""
    combined = _union_by_name(
        stops.withColumn("listed", lit(True)),
        labelled(clustered).withColumn("stored", lit(True)),
    )
    # Group by (id, position) and by (id, name). A value present in only one table is a mismatch.
    value_counts = (
        combined.where(is_catalogue_id())
        .groupingSets(
            [["naptan_id", *COORDINATE_COLUMNS], ["naptan_id", "common_name"]],
            "naptan_id",
            *COORDINATE_COLUMNS,
            "common_name",
        )
        .agg(
            expr("grouping(common_name) = 1 AS is_position"),
            expr("count(listed) AS listed"),
            expr("count(stored) AS stored"),
        )
    )
    per_id = value_counts.groupBy("naptan_id").agg(
        expr("sum(IF(is_position, listed, 0)) AS catalogue_rows"),
        expr("sum(IF(is_position, stored, 0)) AS clustered_rows"),
        expr("bool_or(is_position AND least(listed, stored) = 0) AS has_moved"),
        expr("bool_or(least(listed, stored) = 0) AS differs"),
    )
    difference_sql = """CASE WHEN clustered_rows = 0 THEN 'unclustered'
                         WHEN catalogue_rows = 0 THEN 'retired'
                         WHEN has_moved THEN 'moved'
                         ELSE 'renamed' END AS difference"""
    return per_id.where("differs").selectExpr(
        "naptan_id", difference_sql, "catalogue_rows", "clustered_rows"
    )


def compute_map_centre(stops: DataFrame) -> DataFrame:
    """Return one row with the mean position of all stops that have valid coordinates."""
    return filter_valid_points(stops).agg(
        *(avg(axis).alias(f"centre_{axis}") for axis in COORDINATE_COLUMNS)
    )


def build_map_points(stops: DataFrame) -> DataFrame:
    """Return each stop with valid coordinates, along with a colour derived from its name and the map centre."""
    centre = compute_map_centre(stops).select(struct("*")).scalar().alias("centre")
    map_points = filter_valid_points(stops).select(
        "common_name",
        *COORDINATE_COLUMNS,
        name_color("common_name").alias("color"),
        centre,
    )
    return map_points.select("common_name", *COORDINATE_COLUMNS, "color", "centre.*")
