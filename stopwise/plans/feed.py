"""Queries on the arrivals feed: its contents, data quality and enrichment outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators import enrich, health, listings, sightings
from stopwise.sources.feed import FeedFolder, parse_predictions
from stopwise.sources.tables import Tables

MAIN_INTERCHANGE_NAME = "Quillmoor Cross Interchange"


def parse_feed_responses(
    spark: SparkSession, tables_dir: str, feed_folder: str | None = None
) -> DataFrame:
    """Parse raw feed responses into typed prediction rows, without enrichment.

    If ``feed_folder`` is set, read its JSON files instead of the ``feed_responses`` table.
    """
    if feed_folder:
        return parse_predictions(FeedFolder(spark, feed_folder).responses())
    return parse_predictions(Tables(spark, tables_dir)["feed_responses"])


def station_arrivals(
    spark: SparkSession,
    tables_dir: str,
    column: str = "station_name",
    values: Sequence[str] = (MAIN_INTERCHANGE_NAME,),
    exclude: bool = False,
) -> DataFrame:
    """Filter predictions by ``values`` of ``column`` (station name by default); ``exclude`` inverts the filter."""
    return listings.filter_by_values(
        Tables(spark, tables_dir)["arrivals"], column, values, exclude
    )


def arrivals_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each snapshot's rows by vehicle and arrival time, giving each bus's upcoming stops in order."""
    arrivals = Tables(spark, tables_dir)["arrivals"]
    return listings.with_listing_row_numbers(
        arrivals, "vehicle_id", ["time_to_station", "naptan_id", "line_id"]
    )


def arrivals_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each snapshot's rows by stop and arrival time, giving each stop's upcoming buses in order."""
    arrivals = Tables(spark, tables_dir)["arrivals"]
    return listings.with_listing_row_numbers(
        arrivals, "naptan_id", ["time_to_station", "vehicle_id", "line_id"]
    )


def unmatched_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predictions with no match in the cluster table, with their backfilled cluster where available."""
    tables = Tables(spark, tables_dir)
    clustered_stops = tables["clustered_stops"]
    unmatched = enrich.unmatched_arrivals(tables["arrivals"], clustered_stops)
    return enrich.backfill_clusters(unmatched, clustered_stops, tables["stops"])


def enrichment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each snapshot's predictions by enrichment outcome: matched, recovered, missing stop id or unresolved."""
    tables = Tables(spark, tables_dir)
    return enrich.count_enrichment_outcomes(
        tables["arrivals"], tables["clustered_stops"], tables["stops"]
    )


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report data quality per snapshot: gaps, duplicates, missing values, stale rows and publication time."""
    tables = Tables(spark, tables_dir)
    return health.compute_snapshot_quality(tables["arrivals"], tables["snapshot_runs"])


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff consecutive snapshots into a change log of added, removed and shifted predictions."""
    return sightings.build_change_log(Tables(spark, tables_dir)["arrivals"])
