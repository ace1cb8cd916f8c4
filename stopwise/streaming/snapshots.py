"""Streaming jobs that enrich incoming snapshots and refresh the map's density table.

Each snapshot supersedes the previous one, so nothing is upserted by vehicle or accumulated. A snapshot may span
several micro-batches, and snapshots may arrive out of order. Every batch uses the current version of the stop tables.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.clock import utc_timestamp_literal, to_micros
from stopwise.operators import enrich
from stopwise.operators.density import (
    DEFAULT_HORIZON_MINUTES,
    compute_feed_traffic,
    with_density_color,
)
from stopwise.sources.feed import FeedFolder, parse_predictions
from stopwise.sources.published import PublishedTable
from stopwise.sources.schemas import DENSITY_SCHEMA
from stopwise.sources.snapshots import read_latest, snapshot_keys, snapshot_table
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows
from stopwise.streaming.base import StreamingJob


class StopDirectoryCache:
    """Caches the stop directory and rebuilds it only when the stop tables change, which is rare."""

    _SOURCES = ("clustered_stops", "stops")

    def __init__(self, tables: Tables):
        self._tables = tables
        self._versions = self._directory = None

    def get(self) -> DataFrame:
        versions = [self._tables.version(name) for name in self._SOURCES]
        if versions != self._versions:
            self._directory = checkpoint_rows(
                enrich.build_stop_directory(
                    *(self._tables[name] for name in self._SOURCES)
                )
            )
            self._versions = versions
        return self._directory


class FeedEnrichment(StreamingJob):
    """Parses and enriches raw feed responses, stores them by snapshot, and records each completed batch."""

    name = "live_snapshots"

    def __init__(self, tables: Tables, output: str | None = None):
        super().__init__(tables.spark, output)
        self.directory = StopDirectoryCache(tables)
        self.snapshots = snapshot_table(self.spark, self.root)
        self.completions = PublishedTable(
            self.spark,
            f"{self.root}_completions",
            "pulled_at TIMESTAMP_NTZ, batch_id BIGINT, predictions BIGINT, finished_at TIMESTAMP_NTZ",
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return enrich.project_arrivals(
            parse_predictions(source)
        ).writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = checkpoint_rows(batch_df)
        if not (partition_keys := snapshot_keys(predictions)):
            return
        enriched = enrich.enrich_for_storage(
            predictions, enrich.expand_directory(self.directory.get())
        )
        self.snapshots.append(enriched, batch_id, partition_keys)
        completions = predictions.groupBy("pulled_at").agg(
            lit(batch_id).alias("batch_id"),
            count("*").alias("predictions"),
            utc_timestamp_literal(datetime.now(timezone.utc)).alias("finished_at"),
        )
        self.completions.append(completions, batch_id)

    def result(self) -> DataFrame:
        return read_latest(self.snapshots)


class DensityRefresh(StreamingJob):
    """Stores the latest snapshot's arrivals and overwrites the density table whenever they change."""

    name = "density"

    def __init__(
        self,
        tables: Tables,
        output: str | None = None,
        minutes: int = DEFAULT_HORIZON_MINUTES,
    ):
        super().__init__(tables.spark, output)
        self.directory = StopDirectoryCache(tables)
        self.minutes = minutes
        arrivals_schema = "pulled_at TIMESTAMP_NTZ, vehicle_id STRING, naptan_id STRING, time_to_station BIGINT"
        self.newest = snapshot_table(
            self.spark, f"{self.root}_arrivals", arrivals_schema
        )
        self.density = PublishedTable(self.spark, self.root, DENSITY_SCHEMA)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        arrivals = source.select(
            "pulled_at", "vehicle_id", "naptan_id", "time_to_station"
        )
        return arrivals.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        max_pulled_at = batch_df.agg(F.max("pulled_at")).first()[0]
        stored_keys = self.newest.keys()
        if max_pulled_at is None or any(
            key > to_micros(max_pulled_at) for key in stored_keys
        ):
            return
        latest_arrivals = batch_df.where(
            col("pulled_at") == utc_timestamp_literal(max_pulled_at)
        )
        if to_micros(max_pulled_at) in stored_keys:
            self.newest.append(latest_arrivals, batch_id)
        else:
            self.newest.replace(latest_arrivals, batch_id)
        traffic = compute_feed_traffic(
            self.newest.read(), self.directory.get(), self.minutes
        )
        self.density.replace(with_density_color(traffic), batch_id)

    def result(self) -> DataFrame:
        return self.density.read()


def enrich_feed_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    feed_folder: str | None = None,
) -> DataFrame:
    """Enrich feed pulls as they arrive and return the latest snapshot.

    If ``feed_folder`` is given, read its JSON files instead of the ``feed_responses`` table.
    """
    tables = Tables(spark, tables_dir)
    source = (
        FeedFolder(spark, feed_folder).stream()
        if feed_folder
        else tables.stream("feed_responses")
    )
    return FeedEnrichment(tables, output).run(source, live)


def density_refresh_stream(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    live: bool = False,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Refresh the map's density table as snapshots arrive."""
    tables = Tables(spark, tables_dir)
    return DensityRefresh(tables, output, minutes).run(tables.stream("arrivals"), live)
