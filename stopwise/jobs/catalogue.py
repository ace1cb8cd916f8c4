"""Jobs that read, write and merge the stop catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.functions.ids import is_header
from stopwise.operators.catalogue import drop_repeated_ids, is_usable_stop, upsert_stops
from stopwise.sources import stop_csv
from stopwise.sources.published import PublishedTable, publish
from stopwise.sources.schemas import STOP_SCHEMA, STOP_COLUMNS
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows, resolve_output_folder


def _read_stored_stops(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return stop_csv.read_catalogue(spark, catalogue_dir).where(~is_header())


def write_stops_partitioned(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Append all stops to ``catalogue`` as CSV, partitioned by ``added_at`` minute, and return the full catalogue."""
    catalogue_dir = f"{resolve_output_folder(spark, output)}/catalogue"
    stop_csv.append_partitioned(
        Tables(spark, tables_dir)["stops"], catalogue_dir, col("added_at")
    )
    return _read_stored_stops(spark, catalogue_dir)


def catalogue_bootstrap_job(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the partitioned ``catalogue`` with the stops whose id occurs exactly once.

    Reruns append only ids that are not already loaded. Returns the stored catalogue.
    """
    stops = Tables(spark, tables_dir)["stops"]
    catalogue_dir = f"{resolve_output_folder(spark, output)}/catalogue"
    loaded_ids = _read_stored_stops(spark, catalogue_dir).selectExpr(
        "naptan_id AS loaded_id"
    )
    unique_stops = drop_repeated_ids(stops.where(~is_header()).select(*STOP_COLUMNS))
    new_stops = unique_stops.join(
        loaded_ids, expr("nullif(naptan_id, '') <=> loaded_id"), "left_anti"
    )
    if last_added_at := stops.agg(F.max("added_at")).first()[0]:
        stop_csv.append_partitioned(
            new_stops, catalogue_dir, utc_timestamp_literal(last_added_at)
        )
    return _read_stored_stops(spark, catalogue_dir)


def read_stop_files(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse the CSV catalogue into typed rows, writing bad records and their source file to ``rejected_records``.

    Reads from ``csv_folder`` if given, otherwise from the ``stop_files`` table.
    """
    if csv_folder:
        lines = stop_csv.read_csv_lines(spark, csv_folder)
    else:
        lines = stop_csv.split_csv_lines(Tables(spark, tables_dir)["stop_files"])
    publish(
        stop_csv.rejected_records(lines),
        f"{resolve_output_folder(spark, output)}/rejected_records",
    )
    return stop_csv.parse_stop_records(lines).drop("modified_at")


def upsert_stop_catalogue(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the CSV files into the catalogue, keeping one row per stop in ``current_stops``.

    Rows without a valid id or position are written to ``unusable_rows``. Returns the current row for each stop,
    along with the type of change the files made to it.
    """
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    existing = tables["stops"].selectExpr(
        *STOP_COLUMNS, "added_at AS as_of", "bigint(NULL) AS file_id"
    )
    records = stop_csv.parse_stop_records(
        stop_csv.split_csv_lines(tables["stop_files"])
    )
    updates = checkpoint_rows(
        records.selectExpr(*STOP_COLUMNS, "modified_at AS as_of", "file_id")
    )
    publish(existing.union(updates).where(~is_usable_stop()), f"{output}/unusable_rows")

    merged = checkpoint_rows(
        upsert_stops(existing.where(is_usable_stop()), updates.where(is_usable_stop()))
    )
    PublishedTable(
        spark, f"{output}/current_stops", f"{STOP_SCHEMA}, as_of TIMESTAMP_NTZ"
    ).merge(merged, upsert_stops)
    return merged
