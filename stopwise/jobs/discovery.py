"""Jobs that add missing stops to a catalogue."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stopwise.operators import discovery
from stopwise.sources.collected import CollectedStopStore
from stopwise.sources.feed import parse_predictions
from stopwise.sources.lookup import (
    Lookup,
    explode_bulk_stops,
    landed_bulk_lookup,
    landed_lookup,
    parse_bulk_responses,
)
from stopwise.sources.published import publish
from stopwise.sources.stop_csv import append_flat, split_csv_lines, extract_stop_ids
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows, resolve_output_folder


def discover_stops_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
    cap: int = discovery.LOOKUPS_PER_RUN,
) -> DataFrame:
    """Look up at most ``cap`` feed stops that are missing from the catalogue and store the results.

    Stops are written to ``discovered_stops`` as CSV, in the minute partition of the latest pull, and failed lookups
    to ``failures``. Later runs with the same ``output`` read both, so they advance through the backlog without adding
    duplicates. ``lookup`` defaults to the landed responses. Returns one row per requested id.
    """
    tables = Tables(spark, tables_dir)
    stop_store = CollectedStopStore(spark, resolve_output_folder(spark, output))
    feed_stops = checkpoint_rows(
        tables["arrivals"]
        .groupBy("naptan_id")
        .agg(F.max("pulled_at").alias("pulled_at"))
    )
    backlog = discovery.find_new_stop_ids(
        feed_stops, stop_store.known_ids(tables["stops"])
    )
    backlog = discovery.with_failure_counts(
        backlog, tables["lookup_failures"].union(stop_store.failures.read())
    )
    lookup = lookup or landed_lookup(tables["stop_responses"])
    lookup_results = discovery.fetch_stops(
        discovery.select_next_lookups(backlog, cap), lookup
    )
    stop_store.store(lookup_results, at=feed_stops.agg(F.max("pulled_at")).first()[0])
    return lookup_results.withColumnRenamed("is_good", "is_stored")


def flat_catalogue_topup_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Look up all raw feed stops that are missing from the CSV catalogue and return the appended rows.

    Stops are appended to the headerless ``flat_catalogue``, and failed lookups to ``failures``. Reruns append nothing.
    """
    tables = Tables(spark, tables_dir)
    stop_store = CollectedStopStore(
        spark, resolve_output_folder(spark, output), flat=True
    )
    known_ids = stop_store.known_ids(
        extract_stop_ids(split_csv_lines(tables["stop_files"]))
    )
    new_ids = discovery.find_new_stop_ids(
        parse_predictions(tables["feed_responses"]), known_ids
    )
    lookup_results = discovery.fetch_stops(
        new_ids, lookup or landed_lookup(tables["stop_responses"])
    )
    stop_store.store(lookup_results, at=datetime.now(timezone.utc))
    return discovery.extract_found_stops(lookup_results)


def bulk_discovery_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Process the entire lookup backlog in bulk requests of 20 ids and return the outcome for each id.

    ``lookup`` is called once per request with comma-separated ids, and defaults to the landed responses. Stops are
    appended to the headerless ``flat_catalogue``, and failed or missing ids to ``failures``. A rerun with the same
    ``output`` retries only the failed and missing ids.
    """
    tables = Tables(spark, tables_dir)
    stop_store = CollectedStopStore(
        spark, resolve_output_folder(spark, output), flat=True
    )
    backlog = discovery.find_new_stop_ids(
        tables["arrivals"], stop_store.known_ids(tables["stops"])
    )
    backlog = discovery.with_failure_counts(
        backlog, tables["lookup_failures"].union(stop_store.failures.read())
    )
    lookup_results = discovery.fetch_stops_in_bulk(
        backlog, lookup or landed_bulk_lookup(tables["stop_responses"])
    )
    stop_store.store(
        lookup_results.withColumn("is_good", expr("outcome = 'stored'")),
        at=datetime.now(timezone.utc),
    )
    return lookup_results.drop("http_status")


def bulk_lookup_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Parse bulk lookup responses, append their stops to ``flat_catalogue`` and write ``rejected_requests``."""
    output = resolve_output_folder(spark, output)
    parsed = checkpoint_rows(
        parse_bulk_responses(Tables(spark, tables_dir)["bulk_responses"])
    )
    rejected = parsed.where("NOT is_accepted").select(
        "request_id", "naptan_ids", "fetched_at", "http_status"
    )
    publish(rejected, f"{output}/rejected_requests")
    stops = explode_bulk_stops(parsed)
    append_flat(stops, f"{output}/flat_catalogue")
    return stops
