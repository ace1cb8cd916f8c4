"""Exact and approximate bus density queries for the live map and the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators import density, models, sightings, sketches
from stopwise.operators.density import DEFAULT_HORIZON_MINUTES
from stopwise.operators.enrich import (
    filter_to_stops,
    project_arrivals,
    build_stop_directory,
    with_pull_time,
)
from stopwise.operators.nearest import ClusterIndex
from stopwise.operators.sizing import run_concurrently
from stopwise.sources.files import KEEP_EMPTY_STRINGS
from stopwise.sources.published import open_published
from stopwise.sources.snapshots import LandedHistory, read_latest
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows

# Long enough to include every approaching bus.
LONG_HORIZON_MINUTES = 1000


def _directory(tables: Tables) -> DataFrame:
    return build_stop_directory(tables["clustered_stops"], tables["stops"])


def _traffic_history(tables: Tables, minutes: int) -> DataFrame:
    return density.compute_feed_traffic(tables["arrivals"], _directory(tables), minutes)


def density_dashboard_job(
    spark: SparkSession,
    tables_dir: str,
    minutes: int = DEFAULT_HORIZON_MINUTES,
    output: str | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """Build the map table: approaching buses per cluster in the latest published snapshot, busiest first.

    The snapshot is read from the landed arrivals, and clusters are backfilled only for the unclustered stops it
    references. If ``output`` is set, an index of the landed files is stored there so that reruns skip old files.
    Alternatively, set ``snapshots`` to a table published by enrichment to read only its latest snapshot.
    """
    density.validate_horizon(minutes)
    if snapshots:
        enriched = read_latest(open_published(spark, snapshots), **KEEP_EMPTY_STRINGS)
        return density.build_map_table(
            density.compute_area_traffic(enriched, minutes, by=["pull_time"])
        )
    tables = Tables(spark, tables_dir)
    snapshot, cluster_index = run_concurrently(
        spark,
        lambda: checkpoint_rows(
            project_arrivals(LandedHistory(tables, output).latest_published())
        ),
        lambda: ClusterIndex(tables["clustered_stops"]),
    )
    stop_directory = build_stop_directory(
        tables["clustered_stops"],
        filter_to_stops(tables["stops"], snapshot),
        cluster_index,
    )
    return density.build_map_table(
        with_pull_time(density.compute_feed_traffic(snapshot, stop_directory, minutes))
    )


def density_history(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute the density table for every snapshot in the history."""
    return density.with_density_color(
        _traffic_history(Tables(spark, tables_dir), minutes)
    )


def density_all_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the density per snapshot for every horizon on the forecast slider."""
    tables = Tables(spark, tables_dir)
    return density.compute_density_by_horizon(tables["arrivals"], _directory(tables))


def busiest_clusters(
    spark: SparkSession,
    tables_dir: str,
    places: int = 5,
    minutes: int = LONG_HORIZON_MINUTES,
) -> DataFrame:
    """Return the top ``places`` clusters by approaching bus count in each snapshot."""
    ranked = density.top_clusters(
        _traffic_history(Tables(spark, tables_dir), minutes), places
    )
    return ranked.select(
        "pulled_at",
        "rank_no",
        "cluster_id",
        "buses_approaching",
        "latitude",
        "longitude",
    )


def density_markers(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Build map markers for every snapshot: position, radius, bubble size, label and tooltip."""
    return density.markers(_traffic_history(Tables(spark, tables_dir), minutes))


def density_by_line(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Count approaching buses per cluster and line, with the time until the first arrival."""
    tables = Tables(spark, tables_dir)
    return density.compute_traffic_by_line(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def density_changes(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute the change in each cluster's approaching buses between consecutive snapshots."""
    tables = Tables(spark, tables_dir)
    return density.compute_traffic_changes(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def density_hourly_profile(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Compute each cluster's mean and peak number of approaching buses by local hour of day."""
    tables = Tables(spark, tables_dir)
    return density.compute_hourly_profile(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def density_map_tiles(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Count approaching buses per web map tile at several zoom levels, to render a large network without clusters."""
    tables = Tables(spark, tables_dir)
    return density.compute_traffic_by_tile(
        tables["arrivals"], tables["stops"], minutes=minutes
    )


def cluster_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bus transitions between each pair of clusters over the history."""
    tables = Tables(spark, tables_dir)
    return sightings.compute_cluster_flows(
        tables["arrivals"], tables["clustered_stops"]
    )


def approx_density_history(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Estimate the number of approaching buses per cluster and snapshot using bounded-size bitmap sketches."""
    tables = Tables(spark, tables_dir)
    return sketches.estimate_density(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate typical and upper-tail quantiles of the wait for the next bus in each cluster."""
    tables = Tables(spark, tables_dir)
    return sketches.estimate_wait_quantiles(
        tables["arrivals"], tables["clustered_stops"]
    )


def density_forecast(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Backtest a one-snapshot-ahead forecast of each cluster's bus count, a fallback for a late or failed pull."""
    tables = Tables(spark, tables_dir)
    return models.forecast_density(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def density_anomaly_detection(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Score each cluster and snapshot against baseline traffic, flagging surges, shortfalls and feed faults."""
    tables = Tables(spark, tables_dir)
    return models.score_anomalies(
        tables["arrivals"], tables["clustered_stops"], minutes
    )


def later_session_anomalies(
    spark: SparkSession, tables_dir: str, minutes: int = DEFAULT_HORIZON_MINUTES
) -> DataFrame:
    """Score a later feed session against the history, flagging surges, shortfalls and truncated pulls."""
    tables = Tables(spark, tables_dir)
    return models.score_against_history(
        tables["later_arrivals"], tables["arrivals"], tables["clustered_stops"], minutes
    )
