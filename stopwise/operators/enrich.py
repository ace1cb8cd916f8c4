"""Enrich predictions with the coordinates and cluster of their stop.

The feed is by far the largest table, so all per-stop values are first computed in a lookup table (the *directory*),
which is then joined to the feed once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from stopwise.functions.clock import LOCAL_TIMEZONE, epoch_micros, local_time
from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.functions.ids import has_stop_id
from stopwise.operators.nearest import ClusterIndex
from stopwise.operators.ordering import repeat_rows
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    Sized,
    group_sizes,
    estimate_group_sizes,
    checkpoint_with_size,
    target_parallelism,
)

ARRIVAL_COLUMNS = [
    "pulled_at",
    "vehicle_id",
    "naptan_id",
    "line_id",
    "feed_ts",
    "time_to_station",
]
PLACE_COLUMNS = [*COORDINATE_COLUMNS, "cluster_id"]
# Target snapshots per write task and rows per snapshot file, used when the directory is too large to broadcast.
TASK_SNAPSHOTS, FILE_ROWS = 16, 100_000

_PIECES_PER_BLOCK = 4


def project_arrivals(feed: DataFrame) -> DataFrame:
    """Select the snapshot key and the five prediction fields that enrichment keeps."""
    return feed.select(*ARRIVAL_COLUMNS)


def with_pull_time(df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Add ``pull_time``, the local wall-clock time of the pull at second precision."""
    return df.withColumn("pull_time", local_time("pulled_at", timezone))


def labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``cluster_id``."""
    return df.where("cluster_id IS NOT NULL")


def unlabelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a null ``cluster_id``."""
    return df.where("cluster_id IS NULL")


def require_clusters(df: DataFrame) -> DataFrame:
    """Fail the job that consumes ``df`` if any ``cluster_id`` is null. The check is lazy and needs no extra pass."""
    return df.withColumn(
        "cluster_id",
        coalesce("cluster_id", raise_error("An enriched row has no cluster")),
    )


def select_compact_columns(enriched: DataFrame) -> DataFrame:
    """Select the seven columns that the map needs."""
    return enriched.select(
        "vehicle_id", "naptan_id", "time_to_station", *PLACE_COLUMNS, "pull_time"
    )


def filter_to_stops(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep the rows whose stop id occurs in ``stops``."""
    return df.join(
        stops.select("naptan_id").distinct(), "naptan_id", "left_semi"
    ).select(df.columns)


def exclude_stops(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop the rows whose stop id occurs in ``stops``."""
    return df.join(
        stops.select("naptan_id").distinct(), "naptan_id", "left_anti"
    ).select(df.columns)


def _unclustered(stops: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return catalogued stops with a valid position but no cluster, deduplicated with the row count in ``copies``."""
    locations = (
        filter_valid_points(stops)
        .where(has_stop_id())
        .groupBy("naptan_id", *COORDINATE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    return exclude_stops(locations, labelled(clustered))


def recover_stops(
    stops: DataFrame, clustered: DataFrame, index: ClusterIndex | None = None
) -> DataFrame:
    """Assign each unclustered catalogue stop the cluster of its nearest clustered stop, keeping its own position."""
    return (index or ClusterIndex(clustered)).nearest(_unclustered(stops, clustered))


def get_stored_stops(clustered: DataFrame) -> DataFrame:
    """Return the directory rows that come directly from the cluster table."""
    return (
        labelled(clustered)
        .where("naptan_id IS NOT NULL")
        .selectExpr("naptan_id", *PLACE_COLUMNS, "1L AS copies")
    )


def build_stop_directory(
    clustered: DataFrame, stops: DataFrame, index: ClusterIndex | None = None
) -> DataFrame:
    """Build the lookup table of stops with a stored or recovered cluster.

    Each row represents ``copies`` identical rows of the stop tables. Pass a prebuilt ``index`` to reuse it when
    building several directories from the same cluster table.
    """
    stored = get_stored_stops(clustered)
    return stored.unionByName(
        recover_stops(stops, clustered, index).select(stored.columns)
    )


def expand_directory(directory: DataFrame) -> Sized:
    """Repeat each directory row ``copies`` times and checkpoint the result for reuse across feed batches."""
    return checkpoint_with_size(
        repeat_rows(directory, "copies", "copy_no").drop("copies", "copy_no")
    )


def enrich_with_directory(arrivals: DataFrame, directory: Sized) -> DataFrame:
    """Join predictions to the output of :func:`expand_directory`, dropping those at unknown stops."""
    joined = directory.attach_to(project_arrivals(arrivals), ["naptan_id"])
    return with_pull_time(joined.select(*ARRIVAL_COLUMNS, *PLACE_COLUMNS))


def enrich_for_storage(arrivals: DataFrame, directory: Sized) -> DataFrame:
    """Enrich like :func:`enrich_with_directory`, optimised for a write partitioned by snapshot.

    A shuffle join on stop id would spread every snapshot over every task and need a second shuffle to avoid small
    files. Instead, the feed is shuffled directly to its write tasks, each covering a block of lines for a subset of
    snapshots, and each task receives the directory entries for the stops that its block references.
    """
    if directory.is_small:
        return enrich_with_directory(arrivals, directory)
    feed = project_arrivals(arrivals).where("naptan_id IS NOT NULL")
    stat_exprs = (
        f"greatest({agg_name}(group_rows), 1)" for agg_name in ("count", "max", "sum")
    )
    num_snapshots, max_snapshot_rows, total_rows = (
        group_sizes(feed, ["pulled_at"]).selectExpr(*stat_exprs).first()
    )
    num_blocks = math.ceil(max_snapshot_rows / FILE_ROWS)
    num_snapshot_buckets = max(
        math.ceil(num_snapshots / TASK_SNAPSHOTS),
        min(num_snapshots, target_parallelism(feed.sparkSession) // num_blocks),
    )
    rows_per_salt = math.ceil(total_rows / num_blocks / _PIECES_PER_BLOCK)
    num_tasks = num_blocks * num_snapshot_buckets

    partitioner = SkewAwarePartitioner(
        estimate_group_sizes(feed, ["line_id"], rows_per_salt), rows_per_salt
    )
    salted = partitioner.in_one_piece(feed, xxhash64(*ARRIVAL_COLUMNS))
    salted = salted.withColumn("block", pmod(F.hash("line_id", "piece"), num_blocks))
    # In a large network there are nearly as many (block, stop) pairs as feed rows, so shuffle a short hash of the stop
    # id. A collision only sends an extra entry, which the join on id ignores.
    block_stops = salted.select(
        "block", F.hash("naptan_id").alias("stop_hash")
    ).distinct()
    locations = directory.join_side(directory.rows.select("naptan_id", *PLACE_COLUMNS))
    entries = locations.join(
        block_stops.hint("shuffle_hash"), F.hash("naptan_id") == col("stop_hash")
    )
    entries = entries.withColumn(
        "task", expr(f"explode(sequence(block, {num_tasks - 1}, {num_blocks}))")
    )
    salted = salted.withColumn(
        "task",
        expr(f"block + {num_blocks} * pmod(hash(pulled_at), {num_snapshot_buckets})"),
    )
    salted, entries = (
        df.repartitionById(num_tasks, "task") for df in (salted, entries)
    )
    joined = salted.join(entries.hint("shuffle_hash"), ["task", "naptan_id"])
    # The write needs rows sorted by snapshot. They arrive in long single-snapshot runs that merge in near-linear time,
    # whereas a finer ordering would recompute the key in O(n log n) comparisons. The second sort key is there because
    # Spark's single-key sort uses more memory.
    joined = joined.sortWithinPartitions(epoch_micros("pulled_at"), "pulled_at")
    return with_pull_time(joined.select(*ARRIVAL_COLUMNS, *PLACE_COLUMNS))


def enrich_arrivals(
    arrivals: DataFrame, clustered: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add coordinates, cluster and local pull time to predictions. Duplicate stop rows fan out their predictions."""
    return enrich_with_directory(
        arrivals, expand_directory(build_stop_directory(clustered, stops))
    )


def cluster_membership(clustered: DataFrame) -> DataFrame:
    """Return the distinct non-null (stop id, cluster id) pairs."""
    return (
        labelled(clustered)
        .where("naptan_id IS NOT NULL")
        .select("naptan_id", "cluster_id")
        .distinct()
    )


def in_clusters(
    arrivals: DataFrame, clustered: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each prediction to every distinct stored cluster of its stop."""
    return checkpoint_with_size(cluster_membership(clustered)).attach_to(
        arrivals, ["naptan_id"], how
    )


def unmatched_arrivals(arrivals: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return the predictions whose stop id has no cluster in the cluster table.

    These are a small fraction of the feed, so a large cluster table is compared only with the feed's distinct ids, and
    the unmatched ids are then used to filter the feed.
    """
    known_ids = checkpoint_with_size(labelled(clustered).select("naptan_id").distinct())
    arrivals_with_id = arrivals.where(has_stop_id())
    if known_ids.is_small:
        return project_arrivals(
            known_ids.attach_to(arrivals_with_id, ["naptan_id"], "left_anti")
        )
    ids = arrivals_with_id.selectExpr("naptan_id", "false AS is_known").union(
        known_ids.rows.selectExpr("naptan_id", "true")
    )
    ids = ids.groupBy("naptan_id").agg(expr("any(is_known) AS is_known"))
    unknown_ids = checkpoint_with_size(ids.where("NOT is_known").select("naptan_id"))
    return project_arrivals(
        unknown_ids.attach_to(
            unknown_ids.sift(arrivals_with_id, ["naptan_id"]), ["naptan_id"]
        )
    )


def backfill_clusters(
    unmatched: DataFrame, clustered: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add the recovered position and cluster to unmatched predictions, or nulls if the stop cannot be recovered."""
    recovered = expand_directory(
        recover_stops(stops, clustered).select("naptan_id", *PLACE_COLUMNS, "copies")
    )
    return recovered.attach_to(unmatched, ["naptan_id"], "left").select(
        *unmatched.columns, *PLACE_COLUMNS
    )


def count_enrichment_outcomes(
    arrivals: DataFrame, clustered: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count the predictions that enrichment matches, recovers and drops per snapshot, without computing distances."""
    matches = (
        labelled(clustered)
        .where("naptan_id IS NOT NULL")
        .selectExpr("naptan_id", "1L AS copies")
    )
    stop_outcomes = matches.withColumn("fate", lit("matched"))
    if not filter_valid_points(labelled(clustered)).isEmpty():
        stop_outcomes = stop_outcomes.union(
            _unclustered(stops, clustered).selectExpr(
                "naptan_id", "copies", "'recovered'"
            )
        )
    stop_outcomes = checkpoint_with_size(
        stop_outcomes.groupBy("naptan_id", "fate").agg(F.sum("copies").alias("copies"))
    )

    prediction_counts = arrivals.groupBy("pulled_at", "naptan_id").agg(
        count("*").alias("predictions")
    )
    outcome = coalesce("fate", when(has_stop_id(), "unresolved").otherwise("no_id"))
    classified = prediction_counts.join(
        stop_outcomes.join_side(), "naptan_id", "left"
    ).withColumn("fate", outcome)
    outcome_names = ("matched", "no_id", "recovered", "unresolved")
    return classified.groupBy("pulled_at").agg(
        expr("sum(predictions) AS feed_rows"),
        *(
            expr(f"sum(IF(fate = '{name}', predictions, 0)) AS {name}_rows")
            for name in outcome_names
        ),
        expr("count_if(fate = 'unresolved') AS unresolved_stops"),
        expr("sum(predictions * coalesce(copies, 0)) AS enriched_rows"),
    )
