"""Streaming jobs that keep the stop catalogue and its areas up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.operators.discovery import is_retry_due, fetch_stops, find_new_stop_ids
from stopwise.operators.placement import (
    PLACED_STOP_SCHEMA,
    build_initial_placement,
    next_cluster_label,
    place_stops,
    get_stop_updates,
)
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.ward import THRESHOLD
from stopwise.sources.collected import CollectedStopStore
from stopwise.sources.lookup import Lookup, landed_lookup
from stopwise.sources.published import PublishedTable
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows
from stopwise.streaming.base import StreamingJob

AREAS_PER_PARTITION = 1000
MAX_AREA_PARTITIONS = 1024


def _aggregate_by_stop_id(lookups: DataFrame) -> DataFrame:
    agg_exprs = F.max("is_good"), F.sum("attempts"), F.max("asked_at")
    return checkpoint_rows(
        lookups.groupBy("naptan_id").agg(*agg_exprs).toDF(*lookups.columns)
    )


class StopDiscovery(StreamingJob):
    """Looks up arrival stop ids that are missing from ``stops``, writing to ``discovered_stops`` and ``failures``.

    The catalogue itself is the state: an id it contains is never looked up again, even in a replayed batch. New ids
    are looked up immediately. Failed ids are retried after the new ones, once they reappear in the feed and their
    exponential backoff has elapsed. The catalogue and failure log are read once at startup.
    """

    name = "discovered_stops"

    def __init__(self, stops: DataFrame, lookup: Lookup, output: str | None = None):
        super().__init__(stops.sparkSession, output)
        self.stops = stops
        self.lookup = lookup
        self.collected = CollectedStopStore(self.spark, self.output)
        self._asked = None

    def writer(self, source: DataFrame) -> DataStreamWriter:
        succeeded = self.collected.stops().selectExpr(
            "naptan_id", "true AS is_good", "1L AS attempts", "added_at AS asked_at"
        )
        failed = self.collected.failures.read().selectExpr(
            "naptan_id", "false", "1L", "failed_at"
        )
        self._asked = _aggregate_by_stop_id(succeeded.union(failed))
        return source.select("naptan_id", "pulled_at").writeStream.foreachBatch(
            self.absorb
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = checkpoint_rows(
            batch_df.groupBy("naptan_id").agg(F.max("pulled_at").alias("pulled_at"))
        )
        if (batch_time := seen_ids.agg(F.max("pulled_at")).first()[0]) is None:
            return
        missing_ids = checkpoint_rows(
            find_new_stop_ids(seen_ids, self.stops).join(
                self._asked, "naptan_id", "left"
            )
        )
        for ids in (
            missing_ids.where("is_good IS NULL"),
            missing_ids.where(~col("is_good") & is_retry_due(batch_time)),
        ):
            if not ids.isEmpty():
                responses = fetch_stops(ids.select("naptan_id"), self.lookup)
                self.collected.store(responses, batch_time)
                self._asked = _aggregate_by_stop_id(
                    self._asked.union(
                        responses.select(
                            "naptan_id",
                            "is_good",
                            lit(1),
                            utc_timestamp_literal(batch_time),
                        )
                    )
                )

    def result(self) -> DataFrame:
        return self.collected.stops().drop("added_at")


class IncrementalAreaClustering(StreamingJob):
    """Maintains each stop's current position and area, starting from a stored cluster table.

    Labels are never reused, even after an area has lost all its stops: ``areas_labels`` stores the high-water mark.
    The table is partitioned by label range, and a micro-batch rewrites only the partitions that its stops leave or
    enter. A batch with no changes writes nothing.
    """

    name = "areas"

    def __init__(
        self,
        clustered_stops: DataFrame,
        output: str | None = None,
        threshold: float = THRESHOLD,
    ):
        super().__init__(clustered_stops.sparkSession, output)
        self.clustered = clustered_stops
        self.threshold = threshold
        partition_expr = expr(
            f"pmod(cluster_id div {AREAS_PER_PARTITION}, {MAX_AREA_PARTITIONS})"
        )
        self.areas = PublishedTable(
            self.spark, self.root, PLACED_STOP_SCHEMA, partition_expr
        )
        self.labels = PublishedTable(
            self.spark, f"{self.root}_labels", "cluster_id BIGINT"
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.areas.holds_batch(batch_id):
            return
        current = self.result()
        changes = checkpoint_with_size(get_stop_updates(current, batch_df))
        if not changes.count:
            return
        next_label = next_cluster_label(
            current, self.labels.read() if self.labels.keys() else self.clustered
        )
        self.labels.replace(
            self.spark.range(next_label - 1, next_label, numPartitions=1).toDF(
                "cluster_id"
            )
        )
        updated = place_stops(current, changes.rows, next_label, self.threshold)
        affected_partitions = []
        if self.areas.keys():
            affected_stops = changes.attach_to(
                current.unionByName(updated), ["naptan_id"], "left_semi"
            )
            affected_partitions = [
                row[0]
                for row in affected_stops.select(self.areas.partition)
                .distinct()
                .collect()
            ]
            updated = updated.where(self.areas.partition.isin(affected_partitions))
        self.areas.replace_partitions(
            self.areas.regrouped(updated), affected_partitions, batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.areas.read()
            if self.areas.keys()
            else build_initial_placement(self.clustered)
        )


def discover_stops_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Add unknown stops to the catalogue as they appear in the feed, and return the added stops."""
    tables = Tables(spark, tables_dir)
    discovery = StopDiscovery(
        tables["stops"], lookup or landed_lookup(tables["stop_responses"]), output
    )
    return discovery.run(tables.stream("arrivals"), live)


def incremental_recluster_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Incrementally update areas and their labels from streamed catalogue rows, without a full recluster."""
    tables = Tables(spark, tables_dir)
    return IncrementalAreaClustering(tables["clustered_stops"], output, threshold).run(
        tables.stream("stops"), live
    )


def later_stops_placement_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Assign stops from later catalogue runs to the stored areas, creating new areas along new roads."""
    tables = Tables(spark, tables_dir)
    return IncrementalAreaClustering(tables["clustered_stops"], output, threshold).run(
        tables.stream("later_stops"), live
    )
