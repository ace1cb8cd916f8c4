"""Bus density: the number of distinct buses due to reach each area within a time horizon.

A bus counts once in every area that it approaches, so counts are not additive across areas. Distinct counts are exact;
skewed areas are also partitioned by vehicle so that they do not end up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hour,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stopwise.functions.clock import local_time
from stopwise.functions.colors import density_color
from stopwise.functions.geo import COORDINATE_COLUMNS, map_tile_columns
from stopwise.functions.ids import packed_stop_id
from stopwise.operators import sizing
from stopwise.operators.enrich import in_clusters, labelled
from stopwise.operators.line_tasks import with_line_task
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    Sized,
    estimate_group_sizes,
    checkpoint_with_size,
)
from stopwise.operators.timeline import Timeline
from stopwise.sources.workspace import checkpoint_rows

DEFAULT_HORIZON_MINUTES = 10
SLIDER_MINUTES = range(1, 21)
SNAPSHOT_KEY = ("pulled_at",)

# Marker styling: radius in metres per bus, bubble size range and tooltip suffix.
RADIUS_PER_BUS = 30
BUBBLE_SIZES = (20, 1000)
TOOLTIP_SUFFIX = " buses approaching this area"

TILE_ZOOMS = (10, 12, 14)
_MAX_TILE_LATITUDE = 85
_WEIGHT_COLUMNS = [
    f"{axis}_{part}" for axis in COORDINATE_COLUMNS for part in ("sum", "rows")
]
_MEAN_POSITION_EXPRS = [
    f"try_divide({axis}_sum, {axis}_rows) AS {axis}" for axis in COORDINATE_COLUMNS
]


def validate_horizon(minutes: int) -> int:
    """Return ``minutes``, or raise ``ValueError`` if it is outside the range of the map's slider."""
    if minutes not in SLIDER_MINUTES:
        raise ValueError(
            f"The horizon must be {SLIDER_MINUTES[0]} to {SLIDER_MINUTES[-1]} minutes, not {minutes}"
        )
    return minutes


def within_horizon(minutes: int = DEFAULT_HORIZON_MINUTES) -> Column:
    """Return a predicate for buses due within ``minutes``, inclusive. Overdue buses match; null times do not."""
    return col("time_to_station") <= 60 * minutes


def filter_approaching(
    arrivals: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Keep the predictions within the horizon that have a non-null vehicle id."""
    return arrivals.where(within_horizon(minutes)).where("vehicle_id IS NOT NULL")


def bus_counts(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Count the distinct ``buses`` approaching each stored cluster per snapshot, omitting zero counts."""
    buses = in_clusters(filter_approaching(arrivals, minutes), clustered)
    return buses.groupBy("pulled_at", "cluster_id").agg(
        count_distinct("vehicle_id").alias("buses")
    )


def _with_due_vehicle(predictions: DataFrame, minutes: int) -> DataFrame:
    """Add ``is_due`` (within the horizon) and ``bus`` (the vehicle id if due, otherwise null)."""
    is_due = within_horizon(minutes)
    return predictions.withColumns(
        {"is_due": is_due, "bus": when(is_due, col("vehicle_id"))}
    )


def _aggregate_areas(weighted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct buses and sum coordinates in a single aggregation."""
    return weighted.groupBy(*by, "cluster_id").agg(
        count_distinct("bus").alias("buses_approaching"),
        count_if("is_due").alias("due_rows"),
        *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS),
    )


def _summarise_areas(aggregates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the areas with a due prediction. The mean position also includes predictions outside the horizon."""
    return aggregates.where("due_rows > 0").selectExpr(
        *by, "cluster_id", "buses_approaching", *_MEAN_POSITION_EXPRS
    )


def compute_area_traffic(
    enriched: DataFrame,
    minutes: int = DEFAULT_HORIZON_MINUTES,
    by: Sequence[str] = SNAPSHOT_KEY,
) -> DataFrame:
    """Compute ``buses_approaching`` and the mean position of each cluster with a prediction within the horizon."""
    weights = {f"{axis}_sum": col(axis) for axis in COORDINATE_COLUMNS}
    weights |= {
        f"{axis}_rows": expr(f"int({axis} IS NOT NULL)") for axis in COORDINATE_COLUMNS
    }
    return _summarise_areas(
        _aggregate_areas(
            _with_due_vehicle(labelled(enriched), minutes).withColumns(weights), by
        ),
        by,
    )


def _join_weights_by_line(
    arrivals: DataFrame, weights: Sized, minutes: int
) -> DataFrame:
    """Join predictions to ``weights`` that are too large to broadcast, partitioning by line into ``task``.

    Each task receives the weights of the stops that its lines serve. Skewed lines and rows with a null line are salted.
    If the feed has no ``line_id`` column, it is partitioned by vehicle instead.
    """
    partition_key = "line_id" if "line_id" in arrivals.columns else "vehicle_id"
    stop_key = packed_stop_id()
    salt = xxhash64(*SNAPSHOT_KEY, "vehicle_id", "naptan_id", "time_to_station")
    feed, num_tasks = with_line_task(
        arrivals,
        partition_key,
        weights.rows.selectExpr("naptan_id", *_MEAN_POSITION_EXPRS),
        salt,
    )
    feed, stop_weights = (
        df.where("naptan_id IS NOT NULL").withColumns(stop_key)
        for df in (feed, weights.rows)
    )
    # Pack the stop number and due flag together so that a bus's rows differ in one value, which compresses well.
    packed_call = (
        shiftleft("stop_number", 1) + when(within_horizon(minutes), 1).otherwise(0)
    ).alias("call")
    feed = feed.select(
        "task", *SNAPSHOT_KEY, packed_call, "stop_text", col("vehicle_id").alias("bus")
    )
    feed = feed.repartitionById(num_tasks, "task").withColumn(
        "stop_number", shiftrightunsigned("call", 1)
    )
    # Spark reuses the exchange only if both consumers read the same columns, so reference all of them to avoid pruning.
    task_stops = (
        feed.groupBy("task", *stop_key)
        .agg(F.max(F.hash(*feed.columns)).alias("seen"))
        .where("seen IS NOT NULL")
    )
    task_weights = (
        task_stops.drop("seen")
        .join(stop_weights.hint("merge"), list(stop_key))
        .repartitionById(num_tasks, "task")
    )
    joined = feed.join(task_weights.hint("shuffle_hash"), ["task", *stop_key])
    is_due = col("call").bitwiseAND(1)
    return joined.withColumns(
        {"due_rows": is_due, "bus": when(is_due == 1, col("bus"))}
    )


def _estimate_area_sizes(
    arrivals: DataFrame, weights: Sized, minutes: int
) -> DataFrame:
    """Estimate ``group_rows`` and ``due_rows`` for each cluster in each snapshot."""
    stop_sizes = checkpoint_with_size(
        estimate_group_sizes(
            _with_due_vehicle(arrivals, minutes), [*SNAPSHOT_KEY, "naptan_id", "is_due"]
        )
    )
    areas = weights.rows.join(stop_sizes.join_side(), "naptan_id").groupBy(
        *SNAPSHOT_KEY, "cluster_id"
    )
    sum_exprs = (
        "sum(group_rows) AS group_rows",
        "sum(IF(is_due, group_rows, 0)) AS due_rows",
    )
    return checkpoint_rows(areas.agg(*map(expr, sum_exprs)))


def _aggregate_areas_by_line(
    arrivals: DataFrame, weights: Sized, minutes: int
) -> DataFrame:
    """Compute the same result as :func:`_aggregate_areas` with a single shuffle of the feed.

    A task's lines cover few areas, so it emits few partial aggregates. Skewed clusters are salted by snapshot. They are
    also salted by bus only if a single snapshot is too large for one task, as summing those buckets needs another
    shuffle.
    """
    area_key = [*SNAPSHOT_KEY, "cluster_id"]
    sums = [F.sum(name).alias(name) for name in ("due_rows", *_WEIGHT_COLUMNS)]
    buses = (
        _join_weights_by_line(arrivals, weights, minutes)
        .groupBy("task", *area_key, "bus")
        .agg(*sums)
    )
    sizes = _estimate_area_sizes(arrivals, weights, minutes)
    partitioner = SkewAwarePartitioner(
        sizes.groupBy("cluster_id").agg(F.sum("group_rows").alias("group_rows"))
    )
    fits_in_task = sizes.where(col("due_rows") > sizing.TASK_ROWS).isEmpty()
    buses = partitioner.in_one_piece(
        buses,
        xxhash64(*SNAPSHOT_KEY) if fits_in_task else xxhash64(*SNAPSHOT_KEY, "bus"),
    )
    partials = (
        buses.groupBy("task", *area_key, "piece")
        .agg(collect_list("bus").alias("buses"), *sums)
        .drop("task")
    )
    bus_count = expr(
        "bigint(size(array_distinct(flatten(collect_list(buses))))) AS buses_approaching"
    )
    partition_keys = (
        ["cluster_id"] if partitioner.hot is None else ["cluster_id", "piece"]
    )
    bucket_totals = (
        partials.repartition(partitioner.tasks, *partition_keys)
        .groupBy(*area_key, "piece")
        .agg(bus_count, *sums)
    )
    if fits_in_task:
        return bucket_totals.drop("piece")
    return bucket_totals.groupBy(*area_key).agg(
        F.sum("buses_approaching").alias("buses_approaching"), *sums
    )


def compute_feed_traffic(
    arrivals: DataFrame, directory: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute the same result as :func:`compute_area_traffic` without enriching the feed first.

    Duplicate stop rows become weights in the directory, so they do not fan out the feed's rows.
    """
    weights = directory.groupBy("naptan_id", "cluster_id").agg(
        *(expr(f"sum({axis} * copies) AS {axis}_sum") for axis in COORDINATE_COLUMNS),
        *(
            expr(f"sum(IF({axis} IS NULL, 0, copies)) AS {axis}_rows")
            for axis in COORDINATE_COLUMNS
        ),
    )
    weights = checkpoint_with_size(weights)
    if not weights.is_small:
        return _summarise_areas(
            _aggregate_areas_by_line(arrivals, weights, minutes), SNAPSHOT_KEY
        )
    joined = weights.attach_to(_with_due_vehicle(arrivals, minutes), ["naptan_id"])
    return _summarise_areas(_aggregate_areas(joined, SNAPSHOT_KEY), SNAPSHOT_KEY)


def with_density_norm(
    traffic: DataFrame, by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Add ``density_norm``: the count min-max scaled to [0, 1] within each group, or 0 if all counts are equal."""
    # Checkpoint to avoid recomputing from the much larger feed, as this is read twice below.
    traffic = checkpoint_rows(traffic)
    bounds = expr(
        "struct(min(buses_approaching) AS least, max(buses_approaching) AS most) AS extremes"
    )
    if by:
        with_bounds = checkpoint_with_size(traffic.groupBy(*by).agg(bounds)).attach_to(
            traffic, by
        )
    else:
        with_bounds = traffic.withColumn("extremes", traffic.agg(bounds).scalar())
    norm_expr = "coalesce(try_divide(buses_approaching - extremes.least, extremes.most - extremes.least), 0D)"
    return with_bounds.selectExpr(*traffic.columns, f"{norm_expr} AS density_norm")


def with_density_color(
    traffic: DataFrame, by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Add ``density_norm`` and the ``color`` that it maps to."""
    return with_density_norm(traffic, by).withColumn(
        "color", density_color("density_norm")
    )


def compute_bus_density(
    enriched: DataFrame,
    minutes: int = DEFAULT_HORIZON_MINUTES,
    by: Sequence[str] = SNAPSHOT_KEY,
) -> DataFrame:
    """Compute the map table from enriched predictions, per snapshot or over all rows if ``by`` is empty."""
    return with_density_color(compute_area_traffic(enriched, minutes, by), by)


def sort_by_bus_count(traffic: DataFrame) -> DataFrame:
    """Sort by descending bus count, breaking ties by ascending cluster id."""
    return traffic.orderBy(desc("buses_approaching"), "cluster_id")


def build_map_table(traffic: DataFrame) -> DataFrame:
    """Add ``color`` and ``last_updated`` to one snapshot's traffic and sort it busiest first. Needs ``pull_time``."""
    map_rows = with_density_color(traffic, ["pull_time"]).withColumn(
        "last_updated", col("pull_time").cast("string")
    )
    return sort_by_bus_count(map_rows.drop("pulled_at", "pull_time"))


def top_clusters(traffic: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` busiest clusters per snapshot with ``rank_no``. Tasks shuffle only their local top N."""
    rank = row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(
            desc("buses_approaching"), "cluster_id"
        )
    )
    return traffic.withColumn("rank_no", rank).where(col("rank_no") <= top_n)


def markers(traffic: DataFrame) -> DataFrame:
    """Build a map marker for each cluster: position, radius, bubble size, label and tooltip."""
    min_size, max_size = BUBBLE_SIZES
    return with_density_norm(traffic).selectExpr(
        *SNAPSHOT_KEY,
        "cluster_id",
        "array(longitude, latitude) AS lon_lat",
        f"{RADIUS_PER_BUS} * buses_approaching AS radius",
        f"{min_size} + {max_size - min_size} * density_norm AS bubble_size",
        "string(buses_approaching) AS label",
        f"concat(string(buses_approaching), '{TOOLTIP_SUFFIX}') AS tooltip",
    )


def compute_density_by_horizon(
    arrivals: DataFrame, directory: DataFrame, horizons: Sequence[int] = SLIDER_MINUTES
) -> DataFrame:
    """Compute normalised counts per horizon, reducing each bus to its earliest arrival before exploding by horizon."""
    membership = checkpoint_with_size(
        directory.select("naptan_id", "cluster_id").distinct()
    )
    joined = membership.attach_to(
        arrivals.where(within_horizon(max(horizons))), ["naptan_id"]
    )
    buses = joined.groupBy("pulled_at", "cluster_id", "vehicle_id").agg(
        F.min("time_to_station").alias("due")
    )
    areas = buses.groupBy("pulled_at", "cluster_id").agg(
        expr("min(due) AS first_due"),
        *(
            expr(
                f"count_if(vehicle_id IS NOT NULL AND due <= {60 * horizon}) AS within_{horizon}"
            )
            for horizon in horizons
        ),
    )
    horizon_structs = ", ".join(
        f"struct({horizon} AS horizon_minutes, within_{horizon} AS buses_approaching)"
        for horizon in horizons
    )
    counts = areas.selectExpr(
        "pulled_at", "cluster_id", "first_due", f"inline(array({horizon_structs}))"
    )
    due_counts = counts.where("first_due <= 60 * horizon_minutes")
    by = ["pulled_at", "horizon_minutes"]
    return with_density_norm(
        due_counts.select(*by, "cluster_id", "buses_approaching"), by
    )


def compute_traffic_by_line(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute the bus count, time to the first bus and cluster-wide bus count per snapshot, cluster and line."""
    area_key = ["pulled_at", "cluster_id"]
    joined = in_clusters(filter_approaching(arrivals, minutes), clustered)
    buses = checkpoint_rows(
        joined.groupBy(*area_key, "line_id", "vehicle_id").agg(
            F.min("time_to_station").alias("due")
        )
    )
    lines = buses.groupBy(*area_key, "line_id").agg(
        expr("count(*) AS buses"), expr("min(due) AS soonest_seconds")
    )
    return lines.join(
        buses.groupBy(*area_key).agg(
            count_distinct("vehicle_id").alias("cluster_buses")
        ),
        area_key,
    )


def compute_traffic_changes(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Count the buses that entered or left the horizon since the previous snapshot, per snapshot and cluster."""
    timeline = Timeline(arrivals)
    joined = in_clusters(filter_approaching(arrivals, minutes), clustered)
    buses = timeline.before_and_now(joined, ["cluster_id", "vehicle_id"], "true").where(
        "snapshot_no > 0"
    )
    count_exprs = {
        "buses_before": "count(before)",
        "buses_now": "count(now)",
        "entered": "count_if(before IS NULL)",
        "departed": "count_if(now IS NULL)",
    }
    areas = buses.groupBy("snapshot_no", "cluster_id").agg(
        *(expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    timestamped = timeline.with_previous_at(timeline.with_times(areas))
    return timestamped.select("pulled_at", "cluster_id", "previous_at", *count_exprs)


def compute_hourly_profile(
    arrivals: DataFrame, clustered: DataFrame, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute the mean and peak bus count per cluster and local hour. Snapshots with no buses count as 0."""
    local_hour = hour(local_time("pulled_at")).alias("local_hour")
    pulls = arrivals.select("pulled_at").distinct()
    hours = pulls.groupBy(local_hour).agg(
        expr("count(*) AS snapshots"), expr("min(pulled_at) AS first_at")
    )
    hourly_counts = (
        bus_counts(arrivals, clustered, minutes)
        .groupBy("cluster_id", local_hour)
        .agg(
            expr("sum(buses) AS total"),
            expr("min(struct(-buses AS rank, pulled_at, buses)) AS peak"),
        )
    )
    clusters = labelled(clustered).select("cluster_id").distinct()
    # The broadcast side has at most 24 rows.
    cluster_hours = clusters.withColumn(
        "local_hour", expr("explode(sequence(0, 23))")
    ).join(broadcast(hours), "local_hour")
    return cluster_hours.join(
        hourly_counts, ["cluster_id", "local_hour"], "left"
    ).selectExpr(
        "cluster_id",
        "local_hour",
        "snapshots",
        "coalesce(total, 0) / snapshots AS mean_buses",
        "coalesce(peak.buses, 0) AS peak_buses",
        "coalesce(peak.pulled_at, first_at) AS peak_at",
    )


def compute_traffic_by_tile(
    arrivals: DataFrame,
    stops: DataFrame,
    zooms: Sequence[int] = TILE_ZOOMS,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Count the distinct approaching buses and their stops in each non-empty web map tile, per snapshot and zoom."""
    tile_key = ["zoom", "tile_x", "tile_y"]
    mappable_stops = filter_valid_points(stops).where(
        f"naptan_id IS NOT NULL AND abs(latitude) <= {_MAX_TILE_LATITUDE}"
    )
    tiles = mappable_stops.withColumn("zoom", explode(lit(list(zooms)))).withColumns(
        map_tile_columns("zoom")
    )
    stop_tiles = checkpoint_with_size(tiles.select("naptan_id", *tile_key).distinct())
    approaching = filter_approaching(arrivals, minutes)
    # Unpivot buses and stops into separate rows so that a skewed tile can be salted by either id.
    unpivot_expr = "stack(2, true, vehicle_id, false, naptan_id) AS (is_bus, member)"
    members = stop_tiles.attach_to(approaching, ["naptan_id"]).selectExpr(
        "pulled_at", *tile_key, unpivot_expr
    )
    sizes = stop_tiles.joined_sizes(approaching, ["naptan_id"], tile_key).withColumn(
        "group_rows", expr("2 * group_rows")
    )
    distinct_members = (
        SkewAwarePartitioner(sizes)
        .gather(members, xxhash64("pulled_at", "member"))
        .distinct()
    )
    return distinct_members.groupBy("pulled_at", *tile_key).agg(
        expr("count_if(is_bus) AS buses"), expr("count_if(NOT is_bus) AS stop_count")
    )
