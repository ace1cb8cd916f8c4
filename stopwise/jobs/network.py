"""Jobs that derive stop calls and stop position checks from the rides observed in the feed."""

from pyspark.sql import DataFrame, SparkSession

from stopwise.operators.calls import stop_calls
from stopwise.operators.positions import check_positions
from stopwise.sources.published import publish
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows, resolve_output_folder


def stop_call_log_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``stop_calls`` table with each bus's stop calls, arrival times and prediction drift."""
    calls = stop_calls(Tables(spark, tables_dir)["arrivals"])
    return publish(calls, f"{resolve_output_folder(spark, output)}/stop_calls").read()


def stop_position_check_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Check the catalogue's positions against the rides, and propose new ones in ``positions_to_review``.

    That table holds the suspect and unplaced stops. The catalogue itself is left as it is.
    """
    tables = Tables(spark, tables_dir)
    position_checks = checkpoint_rows(
        check_positions(tables["arrivals"], tables["stops"])
    )
    publish(
        position_checks.where("verdict IN ('suspect', 'unplaced')"),
        f"{resolve_output_folder(spark, output)}/positions_to_review",
    )
    return position_checks
