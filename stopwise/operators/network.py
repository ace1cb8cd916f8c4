"""The bus network inferred from predictions: headways, links between stops and shortest rides to interchanges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, xxhash64

from stopwise.operators.ordering import SkewAwareGroups
from stopwise.operators.paths import shortest_paths_to_targets
from stopwise.operators.sightings import traceable
from stopwise.operators.sizing import SkewAwarePartitioner, estimate_group_sizes
from stopwise.sources.workspace import checkpoint_rows

ITINERARY_HORIZON_SECONDS = 1800
BUNCHING_THRESHOLD_SECONDS = 60
MIN_INTERCHANGE_LINES = 3

_LINK_KEYS = ["from_stop", "to_stop"]


def select_upcoming_calls(arrivals: DataFrame) -> DataFrame:
    """Return the traceable predictions due within the next 30 minutes."""
    return traceable(arrivals).where(
        col("time_to_station").between(0, ITINERARY_HORIZON_SECONDS)
    )


def compute_headways(arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics and bunching counts per line and stop, across all snapshots.

    Buses due in the same second are pre-aggregated into a count, so a window partition holds at most one row per
    second of the 30-minute horizon, even at the busiest stop.
    """
    group_keys = ["pulled_at", "line_id", "naptan_id"]
    calls = select_upcoming_calls(arrivals).where("line_id IS NOT NULL")
    buses = calls.groupBy(*group_keys, "vehicle_id").agg(
        F.min("time_to_station").alias("due")
    )
    due_times = buses.groupBy(*group_keys, "due").agg(expr("count(*) - 1 AS ties"))
    gaps = due_times.withColumn(
        "gap",
        col("due") - lag("due").over(Window.partitionBy(*group_keys).orderBy("due")),
    )
    return (
        gaps.where("gap IS NOT NULL OR ties > 0")
        .groupBy("line_id", "naptan_id")
        .agg(
            expr("count(gap) + sum(ties) AS gaps"),
            expr("coalesce(sum(gap), 0) / (count(gap) + sum(ties)) AS mean_gap"),
            expr("min(IF(ties > 0, 0, gap)) AS min_gap"),
            expr("coalesce(max(gap), 0) AS max_gap"),
            expr(
                f"count_if(gap <= {BUNCHING_THRESHOLD_SECONDS}) + sum(ties) AS bunched"
            ),
        )
    )


def hops(arrivals: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stops in each vehicle's itinerary, for every snapshot."""
    lagged_calls = SkewAwareGroups(
        select_upcoming_calls(arrivals), ["vehicle_id", "pulled_at"]
    ).with_previous(["time_to_station", "naptan_id"])
    return lagged_calls.where("previous_1.naptan_id != naptan_id").selectExpr(
        "vehicle_id",
        "previous_1.naptan_id AS from_stop",
        "naptan_id AS to_stop",
        "time_to_station - previous_1.time_to_station AS seconds",
    )


def _destination_partitioner(arrivals: DataFrame) -> SkewAwarePartitioner:
    """Build a partitioner for hops by destination stop, using each stop's call count as an upper bound on its hops."""
    return SkewAwarePartitioner(
        estimate_group_sizes(
            select_upcoming_calls(arrivals).selectExpr("naptan_id AS to_stop"),
            ["to_stop"],
        )
    )


def _running_time_stats(histogram: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute exact running time statistics per link from a histogram of ``hops`` by salt (``piece``) and duration.

    The 30-minute horizon keeps the number of distinct durations small.
    """
    cumulative_window = Window.partitionBy(*_LINK_KEYS).orderBy("seconds")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("hops").over(cumulative_window) - F.sum("hops").over(
        full_window
    )
    middle_values_sum = (
        "min(IF(past_half >= 0, seconds, NULL)) + min(IF(past_half > 0, seconds, NULL))"
    )
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*_LINK_KEYS)
        .agg(
            expr("sum(hops) AS hops"),
            *extra_aggregates,
            expr(f"({middle_values_sum}) / 2 AS median_seconds"),
            expr("min(seconds) AS min_seconds"),
            expr("max(seconds) AS max_seconds"),
        )
    )


def build_segments(arrivals: DataFrame) -> DataFrame:
    """Return the directed links between stops, with their vehicle counts and running times."""
    # Count each link by duration and by vehicle in one pass. The vehicle rows collapse into one with a null duration.
    unpivot_sql = "stack(2, seconds, NULL, NULL, vehicle_id) AS (seconds, vehicle_id)"
    partitioner = _destination_partitioner(arrivals)
    unpivoted = partitioner.gather(hops(arrivals), xxhash64("vehicle_id")).selectExpr(
        *_LINK_KEYS, "piece", unpivot_sql
    )
    histogram = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(count("*").alias("tally"))
        .groupBy(*_LINK_KEYS, "piece", "seconds")
        .agg(
            expr("sum(IF(seconds IS NULL, 0, tally)) AS hops"),
            expr("count(vehicle_id) AS vehicles"),
        )
    )
    return _running_time_stats(
        histogram.repartition(partitioner.tasks, *_LINK_KEYS),
        F.sum("vehicles").alias("vehicles"),
    )


def shortest_rides_to_interchange(
    arrivals: DataFrame, min_lines: int = MIN_INTERCHANGE_LINES
) -> DataFrame:
    """Return each served stop's shortest ride time to a stop with at least ``min_lines`` lines, or null if unreachable."""
    served_stops = (
        select_upcoming_calls(arrivals)
        .select("naptan_id", "line_id")
        .distinct()
        .groupBy("naptan_id")
    )
    is_interchange = expr(f"count(line_id) >= {min_lines} AS is_interchange")
    served_stops = checkpoint_rows(
        served_stops.agg(is_interchange, F.min("line_id").alias("line"))
    )
    # A ride mostly stays on one line until it ends at the first interchange, so the line is a good graph partition key.
    sources = served_stops.where("NOT is_interchange").selectExpr(
        "naptan_id AS source", "line AS region"
    )
    partitioner = _destination_partitioner(arrivals)
    hops_by_duration = partitioner.gather(
        hops(arrivals), xxhash64("vehicle_id")
    ).groupBy(*_LINK_KEYS, "piece", "seconds")
    link_stats = _running_time_stats(
        hops_by_duration.agg(count("*").alias("hops")).repartition(
            partitioner.tasks, *_LINK_KEYS
        )
    )
    links = link_stats.selectExpr(
        "from_stop AS source", "to_stop AS target", "median_seconds AS cost"
    )
    rides = shortest_paths_to_targets(
        links.join(sources, "source"),
        served_stops.where("is_interchange").select("naptan_id"),
    )
    return served_stops.drop("line").join(
        rides.toDF("naptan_id", "ride_seconds"), "naptan_id", "left"
    )
