"""Streaming jobs that monitor the traffic approaching each cluster. The cluster table is read once at startup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number, when

from stopwise.functions.clock import period_start
from stopwise.operators.density import within_horizon
from stopwise.operators.enrich import cluster_membership, labelled
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.timeline import Timeline
from stopwise.sources.tables import Tables
from stopwise.streaming.base import RollupStream, IntervalStream, time_slot

WINDOW_MINUTES = 5
CROWDING_THRESHOLD = 5


class TrafficWindows(RollupStream):
    """Counts predictions and distinct buses per cluster in tumbling event-time windows on ``feed_ts``."""

    name = "traffic_windows"
    fact_schema = "window_start TIMESTAMP_NTZ, cluster_id BIGINT, vehicle_id STRING"
    result_schema = "window_start TIMESTAMP_NTZ, cluster_id BIGINT, predictions BIGINT, buses BIGINT"
    fact_time = result_time = "window_start"

    def __init__(
        self,
        clustered_stops: DataFrame,
        output: str | None = None,
        window_minutes: int = WINDOW_MINUTES,
    ):
        super().__init__(clustered_stops.sparkSession, output)
        self.membership = checkpoint_with_size(cluster_membership(clustered_stops))
        self.window_minutes = window_minutes

    def to_facts(self, source: DataFrame) -> DataFrame:
        window_start = period_start("feed_ts", self.window_minutes).alias(
            "window_start"
        )
        approaching = source.where(within_horizon()).where("feed_ts IS NOT NULL")
        return approaching.select(window_start, "naptan_id", "vehicle_id")

    def complete(self, batch_df: DataFrame) -> DataFrame:
        return self.membership.attach_to(batch_df, ["naptan_id"]).select(
            "window_start", "cluster_id", "vehicle_id"
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy("window_start", "cluster_id").agg(
            F.sum("copies").alias("predictions"), count("vehicle_id").alias("buses")
        )


class CrowdingAlerts(IntervalStream):
    """Maintains one alert per run of consecutive snapshots with ``threshold`` or more buses approaching a cluster."""

    name = "crowding_alerts"
    # A fact with a null cluster_id only records that its snapshot exists, which is enough to clear an alert.
    fact_schema = "pulled_at TIMESTAMP_NTZ, cluster_id BIGINT, vehicle_id STRING"
    fact_time = "pulled_at"
    result_schema = "cluster_id BIGINT, raised_at TIMESTAMP_NTZ, cleared_at TIMESTAMP_NTZ, snapshots BIGINT, peak_buses BIGINT"
    progress_schema = "cluster_id BIGINT, raised_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, snapshots BIGINT, peak_buses BIGINT"

    def __init__(
        self,
        clustered_stops: DataFrame,
        output: str | None = None,
        threshold: int = CROWDING_THRESHOLD,
    ):
        super().__init__(clustered_stops.sparkSession, output)
        self.membership = checkpoint_with_size(cluster_membership(clustered_stops))
        self.threshold = threshold

    def to_facts(self, source: DataFrame) -> DataFrame:
        approaching_vehicle_id = when(within_horizon(), col("vehicle_id"))
        return source.select(
            "pulled_at", "naptan_id", approaching_vehicle_id.alias("vehicle_id")
        )

    def complete(self, batch_df: DataFrame) -> DataFrame:
        joined = self.membership.attach_to(
            batch_df.where("vehicle_id IS NOT NULL"), ["naptan_id"], "left"
        )
        facts = joined.selectExpr(
            "pulled_at",
            "cluster_id",
            "IF(cluster_id IS NULL, NULL, vehicle_id) AS vehicle_id",
        )
        return facts.unionByName(
            batch_df.where("vehicle_id IS NULL").select("pulled_at"),
            allowMissingColumns=True,
        )

    def extend(
        self, prior_intervals: DataFrame, prior_facts: DataFrame, facts: DataFrame
    ) -> DataFrame:
        timeline = Timeline(prior_facts.union(facts))
        bus_counts = (
            labelled(facts)
            .groupBy("cluster_id", "pulled_at")
            .agg(count("*").alias("buses"))
        )
        crowded = bus_counts.where(col("buses") >= self.threshold)
        segments = timeline.with_numbers(
            prior_intervals.withColumnRenamed("last_at", "pulled_at").union(
                crowded.selectExpr(
                    "cluster_id", "pulled_at AS raised_at", "pulled_at", "1L", "buses"
                )
            )
        )
        # Gaps and islands: snapshot_no minus the row number is constant within a run of consecutive snapshots.
        run_id = col("snapshot_no") - row_number().over(
            Window.partitionBy("cluster_id").orderBy("snapshot_no")
        )
        run_window = Window.partitionBy("cluster_id", "run").orderBy("snapshot_no")
        running_stats = segments.withColumn("run", run_id).select(
            "cluster_id",
            F.min("raised_at").over(run_window).alias("raised_at"),
            col("pulled_at").alias("last_at"),
            F.sum("snapshots").over(run_window).alias("snapshots"),
            F.max("peak_buses").over(run_window).alias("peak_buses"),
            lead("pulled_at").over(run_window).alias("next_at"),
            expr("snapshot_no + 1 AS snapshot_no"),
        )
        last_per_slot = running_stats.where(
            time_slot("next_at") != time_slot("last_at")
        )
        alerts = timeline.with_times(last_per_slot).withColumnRenamed(
            "pulled_at", "cleared_at"
        )
        return alerts.withColumn("goes_on", col("next_at").isNotNull())


def cluster_traffic_windows_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Count approaching buses per cluster in five-minute event-time windows, including late data."""
    tables = Tables(spark, tables_dir)
    return TrafficWindows(tables["clustered_stops"], output).run(
        tables.stream("arrivals"), live
    )


def crowding_alerts_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    threshold: int = CROWDING_THRESHOLD,
) -> DataFrame:
    """Raise an alert when a cluster's approaching bus count reaches ``threshold``, and clear it when it drops below."""
    tables = Tables(spark, tables_dir)
    return CrowdingAlerts(tables["clustered_stops"], output, threshold).run(
        tables.stream("arrivals"), live
    )
