"""Read and write the stop catalogue as CSV, either flat or partitioned by ``year=/month=/day=/hour=/minute=``.

External files are parsed line by line, so a malformed record can be reported without affecting other records. Files
written by this module are known to be valid and are read with Spark's CSV reader.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, regexp_replace, split, when

from stopwise.functions.clock import TIME_PARTITION_COLUMNS, minute_partition_columns
from stopwise.functions.ids import HEADER_ID
from stopwise.functions.parsing import (
    parse_csv_fields,
    first_csv_field,
    is_valid_csv_record,
    number,
)
from stopwise.sources.files import (
    CSV_WITH_HEADER,
    CSV_WITHOUT_HEADER,
    KEEP_EMPTY_STRINGS,
    Location,
)
from stopwise.sources.schemas import STOP_COLUMNS

# The catalogue's CSV header, including the legacy spelling "longitud".
HEADER = ("naptanId", "commonName", "latitude", "longitud")

_FILE_SCHEMA = "naptanId STRING, commonName STRING, latitude DOUBLE, longitud DOUBLE"
_MINUTE_FOLDER_PATTERN = "/".join(
    rf"{column}=(\d+)" for column in TIME_PARTITION_COLUMNS
)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    trimmed = lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    return trimmed.where((col("line") != "") & (first_csv_field("line") != HEADER_ID))


def split_csv_lines(files: DataFrame) -> DataFrame:
    """Split (file_id, file_path, modified_at, csv_text) rows into one row per data line.

    Empty lines and headers are skipped wherever they appear in a file.
    """
    return _filter_data_lines(
        files.withColumn("line", explode(split("csv_text", "\n"))).drop("csv_text")
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines of all CSV files under ``folder``, with the same schema as :func:`split_csv_lines`."""
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    mtime_sql = (
        "unix_millis(_metadata.file_modification_time) * INTERVAL '0.001' SECOND"
    )
    return _filter_data_lines(
        lines.selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_path AS file_path",
            f"TIMESTAMP_NTZ '1970-01-01' + {mtime_sql} AS modified_at",
            "value AS line",
        )
    )


def parse_folder_timestamp(path: str) -> Column:
    """Parse a timestamp from the time partition folders in a path. Return null if they are missing or invalid."""
    parts = (
        f"try_cast(regexp_extract({path}, r'(?:^|/){_MINUTE_FOLDER_PATTERN}(?:/|$)', {group}) AS INT)"
        for group in range(1, len(TIME_PARTITION_COLUMNS) + 1)
    )
    return expr(f"try_make_timestamp_ntz({', '.join(parts)}, 0)")


def parse_stop_records(lines: DataFrame) -> DataFrame:
    """Parse valid four-field lines into typed stops. Empty fields and non-numeric coordinates become null."""
    records = lines.where(is_valid_csv_record("line", len(HEADER))).withColumn(
        "fields", parse_csv_fields("line")
    )
    return records.select(
        "file_id",
        expr("nullif(fields[0], '') AS naptan_id"),
        expr("nullif(get(fields, 1), '') AS common_name"),
        number("get(fields, 2)").alias("latitude"),
        number("get(fields, 3)").alias("longitude"),
        parse_folder_timestamp("file_path").alias("batch_minute"),
        "modified_at",
    )


def rejected_records(lines: DataFrame) -> DataFrame:
    """Return the lines dropped by :func:`parse_stop_records`, with their source file and rejection reason."""
    reason = when(is_valid_csv_record("line"), "wrong number of fields").otherwise(
        "broken quoting"
    )
    rejected = lines.where(~is_valid_csv_record("line", len(HEADER)))
    return rejected.select("file_id", "file_path", "line", reason.alias("reason"))


def extract_stop_ids(lines: DataFrame) -> DataFrame:
    """Extract the id from every line, valid or not, since a stop with a malformed record still counts as collected."""
    return lines.select(first_csv_field("line").alias("naptan_id"))


def _rename_to_csv_header(stops: DataFrame, *extra_cols: Column) -> DataFrame:
    return stops.select(
        *(col(column).alias(name) for column, name in zip(STOP_COLUMNS, HEADER)),
        *extra_cols,
    )


def append_partitioned(stops: DataFrame, folder: str, timestamp: Column) -> None:
    """Append stops to the minute partition for ``timestamp``, with a header in each file. Nothing is overwritten."""
    partition_cols = [
        value.alias(name) for name, value in minute_partition_columns(timestamp).items()
    ]
    df = _rename_to_csv_header(stops, *partition_cols).hint(
        "rebalance", *TIME_PARTITION_COLUMNS
    )
    CSV_WITH_HEADER.writer(df).mode("append").partitionBy(*TIME_PARTITION_COLUMNS).save(
        folder
    )


def append_flat(stops: DataFrame, folder: str) -> None:
    """Append stops to an unpartitioned catalogue as headerless CSV, leaving existing files unchanged."""
    CSV_WITHOUT_HEADER.writer(_rename_to_csv_header(stops)).mode("append").save(folder)


def read_catalogue(
    spark: SparkSession, folder: str, flat: bool = False, keep_empty_texts: bool = False
) -> DataFrame:
    """Read all stops with their minute partition as ``folder``. Return an empty DataFrame if the path is missing."""
    file_format = CSV_WITHOUT_HEADER if flat else CSV_WITH_HEADER
    paths = [folder] if Location(spark, folder).exists() else []
    options = KEEP_EMPTY_STRINGS if keep_empty_texts else {}
    df = file_format.read(
        spark, _FILE_SCHEMA, paths, recursiveFileLookup="true", **options
    )
    path_sql = "_metadata.file_path" if paths else "''"
    partition_path = expr(
        f"nullif(regexp_extract({path_sql}, r'({_MINUTE_FOLDER_PATTERN})/[^/]+$', 1), '')"
    )
    return df.withColumn("folder", partition_path).toDF(*STOP_COLUMNS, "folder")
