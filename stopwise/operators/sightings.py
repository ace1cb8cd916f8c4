"""Track arrival predictions across snapshots.

A *sighting* is the minimum predicted time for a vehicle and stop in one snapshot. Window functions run over sightings,
so each window partition has at most one row per snapshot even if the feed contains duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    last,
    when,
)

from stopwise.functions.clock import seconds_between
from stopwise.functions.ids import has_stop_id, has_vehicle_id
from stopwise.operators.enrich import in_clusters
from stopwise.operators.timeline import Timeline

NEAR_STOP_SECONDS = 60
MAX_LEAD_SECONDS = 1200
MAX_CONFIRMATION_SECONDS = 1800
MIN_SHIFT_SECONDS = 60
MAX_MOVE_SECONDS = 300

VISIT_KEYS = ["vehicle_id", "naptan_id"]


def traceable(arrivals: DataFrame) -> DataFrame:
    """Filter to predictions that have a vehicle id, a stop id and a time to station."""
    return arrivals.where(has_vehicle_id() & has_stop_id()).where(
        "time_to_station IS NOT NULL"
    )


def build_sightings(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per snapshot, vehicle and stop, with the minimum time to station as ``feed_seconds``."""
    return (
        traceable(arrivals)
        .groupBy("pulled_at", *VISIT_KEYS)
        .agg(F.min("time_to_station").alias("feed_seconds"), *extra_aggs)
    )


def confirm_sightings(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return sightings 1 to 20 minutes out that are confirmed by a later sighting within a minute of the stop.

    Adds ``confirmed_at``, the first confirming snapshot, and ``actual_seconds``, the travel time that it implies.
    """
    sightings = build_sightings(
        arrivals.where(col("time_to_station") <= MAX_LEAD_SECONDS), *extra_aggs
    )
    later_window = (
        Window.partitionBy(*VISIT_KEYS)
        .orderBy(desc("pulled_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    near_stop = expr(
        f"IF(feed_seconds <= {NEAR_STOP_SECONDS}, struct(pulled_at, feed_seconds), NULL)"
    )
    confirmed = sightings.withColumn(
        "near", last(near_stop, ignorenulls=True).over(later_window)
    ).where(
        f"feed_seconds > {NEAR_STOP_SECONDS} AND near.pulled_at <= pulled_at + INTERVAL {MAX_CONFIRMATION_SECONDS} SECONDS"
    )
    actual_seconds = seconds_between("pulled_at", "near.pulled_at") + col(
        "near.feed_seconds"
    )
    return confirmed.withColumns(
        {"confirmed_at": col("near.pulled_at"), "actual_seconds": actual_seconds}
    ).drop("near")


def accuracy_by_lead_time(arrivals: DataFrame) -> DataFrame:
    """Aggregate prediction error by lead time in minutes. A positive error means the bus was late."""
    errors = confirm_sightings(arrivals).withColumn(
        "error", expr("actual_seconds - feed_seconds")
    )
    return errors.groupBy(expr("int(ceil(feed_seconds / 60)) AS lead_minutes")).agg(
        expr("count(*) AS pairs"),
        expr("avg(error) AS mean_error"),
        expr("avg(abs(error)) AS mean_abs_error"),
        expr("count_if(abs(error) <= 60) AS within_minute"),
    )


def build_change_log(arrivals: DataFrame) -> DataFrame:
    """Return the sightings added, removed, or shifted by at least a minute since the previous snapshot."""
    timeline = Timeline(arrivals)
    compared = timeline.before_and_now(
        traceable(arrivals), VISIT_KEYS, "time_to_station"
    )
    compared = timeline.with_previous_at(timeline.with_times(compared))
    shift_seconds = seconds_between("previous_at", "pulled_at") + expr(
        "double(now) - before"
    )
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("now").isNull(), "removed")
        .when(F.abs(shift_seconds) >= MIN_SHIFT_SECONDS, "shifted")
    )
    changes = compared.withColumn("change", change_type).where("change IS NOT NULL")
    return changes.selectExpr(
        "pulled_at",
        *VISIT_KEYS,
        "change",
        "before AS seconds_before",
        "now AS seconds_now",
    )


def compute_cluster_flows(arrivals: DataFrame, clustered_stops: DataFrame) -> DataFrame:
    """Count vehicle moves between clusters, assigning each vehicle to the cluster of its next stop."""
    upcoming = in_clusters(
        arrivals.where(has_vehicle_id()).where("time_to_station >= 0"), clustered_stops
    )
    # min() over a struct uses a sort-based aggregate, so pre-aggregate with a scalar min() to reduce its input.
    cluster_etas = upcoming.groupBy("vehicle_id", "pulled_at", "cluster_id").agg(
        F.min("time_to_station").alias("due")
    )
    next_cluster = expr("min(struct(due, cluster_id)).cluster_id AS to_cluster")
    vehicle_clusters = cluster_etas.groupBy("vehicle_id", "pulled_at").agg(next_cluster)
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("pulled_at")
    transitions = vehicle_clusters.withColumns(
        {
            "from_cluster": lag("to_cluster").over(vehicle_window),
            "previous_at": lag("pulled_at").over(vehicle_window),
        }
    )
    within_max_gap = f"pulled_at <= previous_at + INTERVAL {MAX_MOVE_SECONDS} SECONDS"
    moves = transitions.where(f"from_cluster != to_cluster AND {within_max_gap}")
    return moves.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("moves"), count_distinct("vehicle_id").alias("vehicles")
    )
