"""Job that stores mergeable sketches for approximate distinct vehicle counts."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators.sketches import daily_fleet_sketches, roll_up_fleet
from stopwise.sources.published import publish
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import resolve_output_folder


def approx_fleet_rollup(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write distinct-vehicle sketches per cluster and day to ``fleet_sketches`` and return their rollup.

    Distinct counts are not additive across days or clusters, but sketches can be merged.
    """
    tables = Tables(spark, tables_dir)
    sketches = daily_fleet_sketches(tables["arrivals"], tables["clustered_stops"])
    return roll_up_fleet(
        publish(
            sketches, f"{resolve_output_folder(spark, output)}/fleet_sketches"
        ).read()
    )
