"""Queries on the bus network: headways, topology and prediction accuracy."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators import models, network, routes, sightings
from stopwise.sources.tables import Tables


def line_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute headway statistics and bus bunching counts per line and stop."""
    return network.compute_headways(Tables(spark, tables_dir)["arrivals"])


def segment_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute run time statistics for each stop-to-stop segment of the network."""
    return network.build_segments(Tables(spark, tables_dir)["arrivals"])


def ride_time_to_interchange(
    spark: SparkSession, tables_dir: str, lines: int = network.MIN_INTERCHANGE_LINES
) -> DataFrame:
    """Compute the shortest ride time from each served stop to an interchange, to identify poorly connected stops."""
    return network.shortest_rides_to_interchange(
        Tables(spark, tables_dir)["arrivals"], lines
    )


def line_route_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each line's stop sequence per direction, with coordinates for drawing routes on the map."""
    tables = Tables(spark, tables_dir)
    return routes.infer_line_routes(tables["arrivals"], tables["stops"])


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure prediction error by lead time, using the feed's later near-arrival predictions as ground truth."""
    return sightings.accuracy_by_lead_time(Tables(spark, tables_dir)["arrivals"])


def arrival_time_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest a model that corrects systematic bias in the feed's predicted arrival times."""
    return models.correct_arrival_times(Tables(spark, tables_dir)["arrivals"])
