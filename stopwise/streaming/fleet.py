"""Streaming jobs that track per-vehicle state and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lag,
    lead,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.clock import epoch_micros
from stopwise.functions.ids import has_stop_id, has_vehicle_id
from stopwise.sources.published import PublishedTable
from stopwise.sources.tables import Tables
from stopwise.streaming.base import IntervalStream, StreamingJob, time_slot

# Must not exceed the length of a time slot, which is how far back a batch looks for sessions to extend.
SESSION_GAP_SECONDS = 120


def _merge_vehicle_state(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the latest row per vehicle, which is the one with the highest cumulative prediction count."""
    combined = stored.unionByName(updates)
    return (
        combined.groupBy("vehicle_id")
        .agg(max_by(struct("*"), "predictions").alias("row"))
        .select("row.*")
    )


class FleetTable(StreamingJob):
    """Maintains each vehicle's last-seen time and next stop.

    The state is one row per vehicle and does not grow over time, so it is kept in Spark's state store.
    """

    name = "fleet"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.fleet = PublishedTable(
            spark,
            self.root,
            "vehicle_id STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, predictions BIGINT, "
            "next_stop STRING, line_id STRING, time_to_station BIGINT",
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        is_upcoming = has_stop_id() & expr("time_to_station >= 0")
        arrival = when(
            is_upcoming,
            expr(
                "struct(time_to_station, naptan_id, line_id IS NULL AS has_no_line, line_id)"
            ),
        )
        # Always use the latest snapshot, even if it has no upcoming arrival, to avoid falling back to stale data.
        sort_key = struct(
            (-epoch_micros("pulled_at")).alias("age"),
            arrival.isNull().alias("is_idle"),
            arrival.alias("call"),
        )
        vehicles = (
            source.where(has_vehicle_id())
            .groupBy("vehicle_id")
            .agg(
                F.min("pulled_at").alias("first_seen"),
                F.max("pulled_at").alias("last_seen"),
                count("*").alias("predictions"),
                F.min(sort_key)["call"].alias("call"),
            )
        )
        flattened = vehicles.selectExpr(
            "*", "call.naptan_id AS next_stop", "call.line_id", "call.time_to_station"
        )
        return (
            flattened.drop("call")
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
        )

    def absorb(self, updates: DataFrame, batch_id: int) -> None:
        if self.fleet.holds_batch(batch_id):
            # Spark commits its state store only when the batch is fully consumed, even on a replay.
            updates.write.format("noop").mode("append").save()
        else:
            self.fleet.merge(updates, _merge_vehicle_state, batch_id)

    def result(self) -> DataFrame:
        return self.fleet.read()


class VehicleSessions(IntervalStream):
    """Sessionizes each vehicle's activity in the feed. A late row may extend a session or merge two sessions."""

    name = "vehicle_sessions"
    fact_schema = "vehicle_id STRING, pulled_at TIMESTAMP_NTZ, line_id STRING"
    fact_time = "pulled_at"
    result_schema = (
        "vehicle_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, snapshots BIGINT, predictions BIGINT, "
        "line_count BIGINT"
    )
    progress_schema = (
        "vehicle_id STRING, started_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, snapshots BIGINT, predictions BIGINT, "
        "lines ARRAY<STRING>"
    )

    def to_facts(self, source: DataFrame) -> DataFrame:
        return source.where(has_vehicle_id()).select(
            "vehicle_id", "pulled_at", "line_id"
        )

    def extend(
        self, prior_intervals: DataFrame, prior_facts: DataFrame, facts: DataFrame
    ) -> DataFrame:
        # Pre-aggregate so the window functions see one row per pull, however many rows and lines a vehicle reports.
        pulls = facts.groupBy("vehicle_id", "pulled_at").agg(
            F.sum("copies").alias("predictions"), collect_list("line_id").alias("lines")
        )
        segments = prior_intervals.union(
            pulls.selectExpr(
                "vehicle_id",
                "pulled_at AS since",
                "pulled_at",
                "1L",
                "predictions",
                "lines",
            )
        )
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("last_at")
        session_start = expr(
            f"IF(started_at <= previous_at + INTERVAL {SESSION_GAP_SECONDS} SECONDS, NULL, started_at)"
        )
        slot_totals = (
            segments.withColumn("previous_at", lag("last_at").over(vehicle_window))
            .withColumn("started_at", F.max(session_start).over(vehicle_window))
            .groupBy("vehicle_id", "started_at", time_slot("last_at").alias("slot"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("snapshots").alias("snapshots"),
                F.sum("predictions").alias("predictions"),
                array_distinct(flatten(collect_list("lines"))).alias("lines"),
            )
        )
        session_window = Window.partitionBy("vehicle_id", "started_at").orderBy("slot")
        running_cols = {
            name: F.sum(name).over(session_window)
            for name in ("snapshots", "predictions")
        }
        running_cols["lines"] = array_distinct(
            flatten(collect_set("lines").over(session_window))
        )
        running_cols["goes_on"] = lead("slot").over(session_window).isNotNull()
        return slot_totals.withColumns(running_cols).selectExpr(
            "*", "last_at AS ended_at", "size(lines) AS line_count"
        )


def vehicle_last_seen_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Maintain a fleet table with each vehicle's last-seen time and next stop."""
    return FleetTable(spark, output).run(
        Tables(spark, tables_dir).stream("arrivals"), live
    )


def vehicle_sessions_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Sessionize each vehicle's activity in the feed to expose dropouts and time in service."""
    return VehicleSessions(spark, output).run(
        Tables(spark, tables_dir).stream("arrivals"), live
    )
