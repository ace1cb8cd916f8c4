"""Filtering stops to valid points and deduplicating points into weighted positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from stopwise.functions.geo import COORDINATE_COLUMNS, is_valid_position


def filter_valid_points(stops_df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates, including duplicates and rows with missing ids."""
    return stops_df.where(is_valid_position())


def deduplicate_positions(points_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per distinct position, with its point count as ``weight``.

    All geometry operations start here, so a default position shared by a third of the rows is processed as one row.
    """
    return points_df.groupBy(*COORDINATE_COLUMNS).agg(
        count("*").alias("weight"), *extra_aggregates
    )
