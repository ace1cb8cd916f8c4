"""End-to-end job that builds the map table from raw feed pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopwise.functions.clock import from_micros, utc_timestamp_literal
from stopwise.jobs.clustering import rebuild_cluster_table
from stopwise.operators import discovery, enrich
from stopwise.operators.density import (
    DEFAULT_HORIZON_MINUTES,
    compute_bus_density,
    sort_by_bus_count,
)
from stopwise.sources.feed import parse_predictions
from stopwise.sources.lookup import Lookup, landed_lookup
from stopwise.sources.published import PublishedTable
from stopwise.sources.schemas import STOP_SCHEMA, STOP_COLUMNS
from stopwise.sources.snapshots import snapshot_keys, snapshot_table
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import resolve_output_folder, materialize_as_parquet


def _extend_catalogue(
    stops: DataFrame, predictions: DataFrame, lookup: Lookup, output: str
) -> DataFrame:
    """Publish ``stops`` plus any new stops resolved from ``predictions``. Stops found earlier are not refetched."""
    catalogue = PublishedTable(
        stops.sparkSession, f"{output}/extended_stops", STOP_SCHEMA
    )
    known_stops = stops.union(enrich.exclude_stops(catalogue.read(), stops))
    lookup_results = discovery.fetch_stops(
        discovery.find_new_stop_ids(predictions, known_stops), lookup
    )
    catalogue.replace(known_stops.union(discovery.extract_found_stops(lookup_results)))
    return catalogue.read()


def _publish_latest_snapshot(
    predictions: DataFrame, clustered: DataFrame, output: str
) -> DataFrame:
    """Enrich and publish the latest snapshot. All stops with coordinates were just clustered, so none needs a fallback."""
    keys = snapshot_keys(predictions)[-1:]
    latest_predictions = predictions.where(
        col("pulled_at").isin([utc_timestamp_literal(from_micros(key)) for key in keys])
    )
    snapshots = snapshot_table(predictions.sparkSession, f"{output}/snapshots")
    stop_directory = enrich.expand_directory(enrich.get_stored_stops(clustered))
    snapshots.replace_partitions(
        enrich.enrich_for_storage(latest_predictions, stop_directory), keys
    )
    return snapshots.read(keys)


def feed_to_map_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Discover stops, rebuild the clusters, enrich the latest snapshot and return its map table.

    The stages overwrite ``extended_stops``, ``clustered_stops`` and one partition of ``snapshots``. Each write is
    atomic, so an interrupted run can be completed by rerunning the job.
    """
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    predictions = materialize_as_parquet(
        enrich.project_arrivals(parse_predictions(tables["feed_responses"]))
    )
    lookup = lookup or landed_lookup(tables["stop_responses"])
    catalogue = _extend_catalogue(
        tables["stops"].select(*STOP_COLUMNS), predictions, lookup, output
    )
    clustered = rebuild_cluster_table(catalogue, output)
    density = compute_bus_density(
        _publish_latest_snapshot(predictions, clustered, output), minutes
    )
    with_cluster_info = density.join(
        clustered.select("cluster_id", "first_stop", "cluster_size").distinct(),
        "cluster_id",
    )
    return sort_by_bus_count(
        with_cluster_info.select(
            "pulled_at", "first_stop", "cluster_size", *density.columns[1:]
        )
    )
