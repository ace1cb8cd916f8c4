"""Batch and streaming readers for the input tables, with explicit schemas and standard column names."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stopwise.sources.collected import CollectedStopStore
from stopwise.sources.files import PARQUET, FileFormat, Location
from stopwise.sources.published import PublishedTable
from stopwise.sources.schemas import (
    CLUSTERED_STOP_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    COLUMN_RENAMES,
)


def cluster_table(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the cluster table that the clustering jobs publish under ``folder``."""
    return PublishedTable(spark, f"{folder}/clustered_stops", CLUSTERED_STOP_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """A folder of landed tables, each stored as a file or folder named ``<name>.<format>``.

    Jobs that write their output to this folder feed downstream jobs: discovered stops are unioned into ``stops``,
    and a rebuilt cluster table takes precedence over the landed one.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat = PARQUET

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.{self.file_format.name}"

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current state of a table. The file listing is refreshed on every call."""
        if (
            name == "clustered_stops"
            and (rebuilt := cluster_table(self.spark, self.folder)).keys()
        ):
            return rebuilt.read()
        landed = self.file_format.read(
            self.spark, INPUT_TABLE_SCHEMAS[name], [self._path(name)]
        )
        landed = landed.withColumnsRenamed(COLUMN_RENAMES)
        if (
            name == "stops"
            and (discovered := CollectedStopStore(self.spark, self.folder)).has_stops()
        ):
            return landed.unionByName(discovered.stops())
        return landed

    def from_files(self, name: str, files: Iterable[str]) -> DataFrame:
        """Read specific files of a landed table, given as the percent-encoded URLs that Spark lists."""
        df = self.file_format.read(
            self.spark, INPUT_TABLE_SCHEMAS[name], [unquote(file) for file in files]
        )
        return df.withColumnsRenamed(COLUMN_RENAMES)

    def version(self, name: str) -> tuple:
        """Return a fingerprint that changes when the table gains or loses files or is replaced. No data is read."""
        location = Location(self.spark, self._path(name))
        return location.exists() and location.modified_millis(), frozenset(
            self[name].inputFiles()
        )

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a landed table as a file stream. A large backlog is processed in micro-batches of bounded size."""
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.format(self.file_format.name).schema(
            INPUT_TABLE_SCHEMAS[name]
        )
        reader = reader.options(
            **self.file_format.options, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.load(path).withColumnsRenamed(COLUMN_RENAMES)
