"""Storage for stop lookup results: a CSV catalogue of discovered stops and a log of failed lookups."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.sources.files import Location
from stopwise.sources.published import PublishedTable
from stopwise.sources.schemas import INPUT_TABLE_SCHEMAS, STOP_COLUMNS
from stopwise.sources.stop_csv import (
    append_flat,
    append_partitioned,
    parse_folder_timestamp,
    read_catalogue,
)


@dataclass(frozen=True)
class CollectedStopStore:
    """A stop catalogue and a ``failures`` table under ``root``. The catalogue also tracks completed lookups.

    The catalogue is stored in ``discovered_stops``, partitioned by minute, or in ``flat_catalogue`` if ``flat`` is set.
    """

    spark: SparkSession
    root: str
    flat: bool = False

    @property
    def folder(self) -> str:
        return f"{self.root}/{'flat_catalogue' if self.flat else 'discovered_stops'}"

    @property
    def failures(self) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.root}/failures", INPUT_TABLE_SCHEMAS["lookup_failures"]
        )

    def has_stops(self) -> bool:
        return Location(self.spark, self.folder).exists()

    def stops(self) -> DataFrame:
        """Read the stops discovered so far, deriving ``added_at`` from each row's minute partition."""
        stored_stops = read_catalogue(
            self.spark, self.folder, self.flat, keep_empty_texts=True
        )
        return stored_stops.select(
            *STOP_COLUMNS, parse_folder_timestamp("folder").alias("added_at")
        )

    def known_ids(self, catalogue: DataFrame) -> DataFrame:
        """Return the ids that need no lookup: those in ``catalogue`` plus those already discovered."""
        return catalogue.select("naptan_id").union(self.stops().select("naptan_id"))

    def store(self, responses: DataFrame, at: datetime) -> None:
        """Append failed lookups to the failure log and successful ones to the catalogue, skipping empty writes."""
        failed = responses.where("NOT is_good")
        successful = responses.where("is_good")
        if not failed.isEmpty():
            self.failures.append(
                failed.withColumn("failed_at", utc_timestamp_literal(at))
            )
        if successful.isEmpty():
            return
        if self.flat:
            append_flat(successful, self.folder)
        else:
            append_partitioned(successful, self.folder, utc_timestamp_literal(at))
