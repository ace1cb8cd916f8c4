"""Queries on the stop catalogue and the API lookups that populate it."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators import catalogue, discovery
from stopwise.sources.tables import Tables


def parse_stop_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse stop details from all stored lookup responses, without calling the API again."""
    return discovery.extract_stop_details(Tables(spark, tables_dir)["stop_responses"])


def failed_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise failed lookups per stop id: the failure count, the last status and whether a later lookup succeeded."""
    tables = Tables(spark, tables_dir)
    return discovery.summarize_failures(
        tables["stop_responses"], tables["lookup_failures"]
    )


def lookup_batches(
    spark: SparkSession, tables_dir: str, size: int = discovery.IDS_PER_REQUEST
) -> DataFrame:
    """Split the lookup backlog into request batches of comma-separated ids, those with the fewest failures first."""
    tables = Tables(spark, tables_dir)
    backlog = discovery.find_new_stop_ids(tables["arrivals"], tables["stops"])
    return discovery.build_request_batches(
        discovery.with_failure_counts(backlog, tables["lookup_failures"]), size
    )


def stop_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of stop location and name changes from the append-only catalogue."""
    return catalogue.build_stop_versions(Tables(spark, tables_dir)["stops"])


def stop_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each stop id appears in the feed, the catalogue and the cluster table."""
    tables = Tables(spark, tables_dir)
    return catalogue.compute_stop_coverage(
        tables["arrivals"], tables["stops"], tables["clustered_stops"]
    )


def dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows and distinct stop ids in the feed history, the catalogue, the cluster table and the lookup backlog."""
    tables = Tables(spark, tables_dir)
    return catalogue.compute_table_sizes(
        tables["arrivals"], tables["stops"], tables["clustered_stops"]
    )


def cluster_table_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stops that differ between the cluster table and the catalogue, to help decide when to rebuild the clusters."""
    tables = Tables(spark, tables_dir)
    return catalogue.find_stale_stops(tables["stops"], tables["clustered_stops"])


def stop_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a map point for each stop, with a colour derived from its name and the coordinates of the map centre."""
    return catalogue.build_map_points(Tables(spark, tables_dir)["stops"])
