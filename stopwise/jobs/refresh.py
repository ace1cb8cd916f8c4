"""Refresh job: process landed feed files, publish the latest snapshot, and build the map from that snapshot only."""

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.functions.geo import COORDINATE_COLUMNS
from stopwise.operators import enrich
from stopwise.operators.density import (
    DEFAULT_HORIZON_MINUTES,
    compute_area_traffic,
    validate_horizon,
    build_map_table,
)
from stopwise.operators.nearest import ClusterIndex
from stopwise.operators.sizing import Sized
from stopwise.sources.feed import FeedFolder, parse_predictions
from stopwise.sources.fixed_place import LatestSnapshotFolder
from stopwise.sources.published import PublishedTable, PublishError
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import (
    checkpoint_rows,
    checkpoint_with_metrics,
    resolve_output_folder,
)

_CYCLE = "cycle_no BIGINT, pulled_at TIMESTAMP_NTZ, outcome STRING"
_MAP = (
    "cluster_id BIGINT, buses_approaching BIGINT, latitude DOUBLE, longitude DOUBLE, density_norm DOUBLE, "
    "color ARRAY<INT>, last_updated STRING"
)


def current_map(
    spark: SparkSession, output: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Build the map table, reading only the snapshot in the ``latest`` folder under ``output``."""
    return build_map_table(
        compute_area_traffic(
            LatestSnapshotFolder(spark, output).read(),
            validate_horizon(minutes),
            by=["pull_time"],
        )
    )


class _IncrementalStopDirectory:
    """Stop directory reused across pulls. Each unclustered stop is assigned a cluster once, when it first appears."""

    def __init__(self, clustered_stops: DataFrame, stops: DataFrame):
        self._index = ClusterIndex(clustered_stops, keep_runs=True)
        self._stored = enrich.expand_directory(enrich.get_stored_stops(clustered_stops))
        self._unclustered = checkpoint_rows(
            enrich.exclude_stops(
                stops.select("naptan_id", *COORDINATE_COLUMNS), self._stored.rows
            )
        )
        self._recovered = Sized(self._stored.rows.limit(0), count=0, size_bytes=0)

    def covering(self, predictions: DataFrame) -> Sized:
        """Return a directory covering every stop in ``predictions`` that has or can be assigned a cluster."""
        stored = self._stored
        previously_recovered = self._recovered
        new_stops = enrich.filter_to_stops(
            enrich.exclude_stops(self._unclustered, previously_recovered.join_side()),
            predictions,
        )
        # None of these stops are in the cluster table, so only the cluster index is needed.
        new_entries = enrich.build_stop_directory(
            stored.rows.limit(0), new_stops, self._index
        )
        # Rebalance so that the partition count does not grow with every pull.
        combined = (
            enrich.get_stored_stops(previously_recovered.rows)
            .unionByName(new_entries)
            .hint("rebalance")
        )
        recovered = self._recovered = enrich.expand_directory(combined)
        return Sized(
            stored.rows.union(recovered.rows),
            stored.count + recovered.count,
            stored.size_bytes + recovered.size_bytes,
        )


class _RefreshLoop:
    """Runs refresh cycles sequentially. Progress is stored in the completions table, so a new instance can resume."""

    def __init__(self, tables: Tables, feed: FeedFolder, output: str, minutes: int):
        self.tables = tables
        self.feed = feed
        self.output = output
        self.minutes = minutes
        self.maps = PublishedTable(
            tables.spark, f"{output}/cycle_maps", f"{_CYCLE}, {_MAP}", col("cycle_no")
        )
        self.completions = PublishedTable(
            tables.spark, f"{output}/cycles", f"{_CYCLE}, finished_at TIMESTAMP_NTZ"
        )
        self.done = self.completions.read().where("outcome != 'failed'")
        latest_published_at = expr("max(IF(outcome = 'published', pulled_at, NULL))")
        self.cycle_no, self.published_at = self.done.agg(
            count("*"), latest_published_at
        ).first()
        self._versions = self._directory = self._drawn = None

    def _directory_for(self, predictions: DataFrame) -> Sized:
        """Return the stop directory for ``predictions``, reloading the stop tables only if they have changed."""
        versions = self.tables.version("clustered_stops"), self.tables.version("stops")
        if versions != self._versions:
            self._directory = _IncrementalStopDirectory(
                self.tables["clustered_stops"], self.tables["stops"]
            )
            self._versions = versions
        return self._directory.covering(predictions)

    def _publish(self, pulled_at: datetime) -> str:
        """Enrich and promote a pull unless it is empty or late, and return the outcome."""
        predictions = enrich.project_arrivals(
            parse_predictions(self.feed.pull(pulled_at))
        )
        predictions, row_count = checkpoint_with_metrics(predictions, count("*"))
        if not row_count:
            return "empty"
        if self.published_at and self.published_at > pulled_at:
            return "late"
        directory = self._directory_for(predictions)
        LatestSnapshotFolder(self.tables.spark, self.output).promote(
            enrich.enrich_with_directory(predictions, directory)
        )
        self.published_at = pulled_at
        return "published"

    def _draw(self, placeholder_df: DataFrame) -> DataFrame:
        """Return the latest snapshot's map, or a row of nulls if it is empty. Valid until the next promotion."""
        map_df, row_count = checkpoint_with_metrics(
            current_map(self.tables.spark, self.output, self.minutes), count("*")
        )
        return (
            map_df
            if row_count
            else map_df.unionByName(placeholder_df, allowMissingColumns=True)
        )

    def _stamped(self, df: DataFrame, pulled_at: datetime, outcome: str) -> DataFrame:
        cycle_columns = {
            "cycle_no": lit(self.cycle_no),
            "pulled_at": utc_timestamp_literal(pulled_at),
            "outcome": lit(outcome),
        }
        return df.withColumns(
            cycle_columns
            | {"finished_at": utc_timestamp_literal(datetime.now(timezone.utc))}
        )

    def run_cycle(self, pulled_at: datetime) -> None:
        """Run one refresh cycle. Every step before the completion record is written is idempotent."""
        self.cycle_no += 1
        placeholder_df = self.tables.spark.range(1, numPartitions=1)
        try:
            outcome = self._publish(pulled_at)
        except PublishError:
            self.completions.append(self._stamped(placeholder_df, pulled_at, "failed"))
            raise
        if outcome == "published" or self._drawn is None:
            self._drawn = self._draw(placeholder_df)
        self.maps.replace_partitions(
            self._stamped(self._drawn, pulled_at, outcome), [self.cycle_no]
        )
        self.completions.append(self._stamped(placeholder_df, pulled_at, outcome))


def _pulls_in_arrival_order(responses: DataFrame) -> Iterator[datetime]:
    pulls = responses.groupBy("pulled_at").agg(
        F.max("received_at").alias("complete_at")
    )
    return (
        row.pulled_at for row in pulls.orderBy("complete_at", "pulled_at").collect()
    )


def refresh_cycle_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed_folder: str | None = None,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Run one refresh cycle per pull, in arrival order, and return the state of the map after each cycle.

    Each cycle reads its pull's JSON files from ``feed_folder``. If no folder is given, ``feed_responses`` is first
    landed as JSON files. The enriched rows overwrite the CSV snapshot in ``latest``, unless the pull is 'empty' or
    'late' (older than the published pull). The map is then built from ``latest`` and written to ``cycle_maps``; an
    empty map is stored as one row of nulls. ``cycles`` records every completed cycle and every failed promotion. A
    failed promotion also aborts the run. Rerunning with the same ``output`` processes the pulls not yet completed.
    """
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    feed = FeedFolder(spark, resolve_output_folder(spark, feed_folder))
    loop = _RefreshLoop(tables, feed, output, validate_horizon(minutes))
    pending_responses = (
        feed.responses() if feed_folder else tables["feed_responses"]
    ).join(loop.done, "pulled_at", "left_anti")
    if not feed_folder:
        feed.land(pending_responses)
    for pulled_at in _pulls_in_arrival_order(pending_responses):
        loop.run_cycle(pulled_at)
    return loop.maps.read()
