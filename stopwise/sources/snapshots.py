"""Storage for enriched snapshots and selection of the latest snapshot."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from stopwise.functions.clock import epoch_micros, utc_timestamp_literal
from stopwise.sources.files import PARQUET, FileFormat
from stopwise.sources.published import PublishedTable
from stopwise.sources.schemas import ENRICHED_SCHEMA
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import checkpoint_rows

_MICROS_PER_DAY = 86_400_000_000


def snapshot_table(
    spark: SparkSession,
    root: str,
    schema: str = ENRICHED_SCHEMA,
    file_format: FileFormat = PARQUET,
) -> PublishedTable:
    """Return a table with one partition per snapshot, keyed by ``pulled_at`` in epoch microseconds."""
    return PublishedTable(
        spark, root, schema, epoch_micros("pulled_at"), file_format, _MICROS_PER_DAY
    )


def snapshot_keys(df: DataFrame) -> list[int]:
    """Return the snapshot partition keys in ``df``, oldest first. Only one value per pull is collected."""
    return sorted(
        row[0]
        for row in df.select("pulled_at")
        .distinct()
        .select(epoch_micros("pulled_at"))
        .collect()
    )


def read_latest(snapshots: PublishedTable, **options: str) -> DataFrame:
    """Read the latest committed snapshot by pull time. A late-arriving older snapshot never replaces it."""
    latest_key = snapshots.last_key()
    return snapshots.read([] if latest_key is None else [latest_key], **options)


def _pulls_by_file(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(input_file_name().alias("file"), "pulled_at").distinct()


class LandedHistory:
    """Landed arrivals with a file-to-snapshot index used for file pruning.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so building the index requires a scan of ``pulled_at``.
    If an ``output`` folder is given, the index is persisted there as ``arrival_files`` and later runs scan only newly
    landed files. Landed files must be immutable.
    """

    def __init__(self, tables: Tables, output: str | None = None):
        self._tables = tables
        self._pulls = (
            self._stored_index(output)
            if output
            else checkpoint_rows(_pulls_by_file(tables["arrivals"]))
        )

    def _stored_index(self, output: str) -> DataFrame:
        spark = self._tables.spark
        index = PublishedTable(
            spark, f"{output}/arrival_files", "file STRING, pulled_at TIMESTAMP_NTZ"
        )
        landed = spark.createDataFrame(
            pa.table(
                {"file": pa.array(self._tables["arrivals"].inputFiles(), pa.string())}
            )
        )
        unindexed = landed.join(index.read(), "file", "left_anti")
        if files := [row.file for row in unindexed.collect()]:
            index.append(
                unindexed.join(
                    _pulls_by_file(self._tables.from_files("arrivals", files)),
                    "file",
                    "left",
                )
            )
        return (
            index.read()
            .where("pulled_at IS NOT NULL")
            .join(landed, "file", "left_semi")
        )

    def keys(self) -> list[int]:
        """Return the partition keys of all landed snapshots, oldest first."""
        return snapshot_keys(self._pulls)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows pulled between ``start`` and ``end``, inclusive."""
        in_range = col("pulled_at").between(
            utc_timestamp_literal(start), utc_timestamp_literal(end)
        )
        files = [
            row.file
            for row in self._pulls.where(in_range).select("file").distinct().collect()
        ]
        return self._tables.from_files("arrivals", files).where(in_range)

    def latest_published(self) -> DataFrame:
        """Read the latest non-empty snapshot that has a run with the outcome 'published'."""
        published_runs = self._tables["snapshot_runs"].where("outcome = 'published'")
        latest_ts = (
            self._pulls.join(published_runs, "pulled_at", "left_semi")
            .agg(F.max("pulled_at"))
            .first()[0]
        )
        return (
            self._tables.from_files("arrivals", [])
            if latest_ts is None
            else self.between(latest_ts, latest_ts)
        )
