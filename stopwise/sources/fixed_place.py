"""Publish the latest complete snapshot as plain CSV at a fixed path, for consumers that do not use this library."""

import uuid
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources.files import CSV_WITH_HEADER, Location
from stopwise.sources.published import STORAGE_ERRORS, publish_with_retries
from stopwise.sources.schemas import COMPACT_ENRICHED_SCHEMA


@dataclass(frozen=True)
class LatestSnapshotFolder:
    """The ``latest`` folder under ``root``, replaced in full by renaming folders.

    Each snapshot is written to ``staging`` and then moved into place, leaving no staged copy. The previous snapshot is
    moved to ``superseded`` for a retention policy to clean up. Readers never see a mix of the two, but an external
    reader finds no folder between the two renames and must retry. Requires a file system with atomic folder renames.
    """

    spark: SparkSession
    root: str
    schema: str = COMPACT_ENRICHED_SCHEMA

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.root}/{name}")

    def read(self) -> DataFrame:
        """Read the current snapshot, even during a swap. Return an empty DataFrame if none has been published."""
        existing_paths = [
            f"{self.root}/{name}"
            for name in ("latest", "outgoing")
            if self._at(name).exists()
        ]
        return CSV_WITH_HEADER.read(self.spark, self.schema, existing_paths[:1])

    def promote(self, df: DataFrame) -> None:
        """Publish ``df`` as the current snapshot. On failure, keep the previous one and raise :class:`PublishError`."""
        write_id = uuid.uuid4().hex
        CSV_WITH_HEADER.writer(df.to(StructType.fromDDL(self.schema))).save(
            f"{self.root}/staging/{write_id}"
        )
        publish_with_retries(
            lambda: self._swap(self._at(f"staging/{write_id}")), f"{self.root}/latest"
        )
        with suppress(*STORAGE_ERRORS):
            self._retire()

    def _retire(self) -> None:
        if self._at("outgoing").exists():
            self._at("outgoing").move_to(self._at(f"superseded/{uuid.uuid4().hex}"))

    def _swap(self, staged: Location) -> None:
        latest = self._at("latest")
        outgoing = self._at("outgoing")
        if not staged.exists():
            return
        if latest.exists():
            self._retire()
            latest.move_to(outgoing)
        try:
            staged.move_to(latest)
        except STORAGE_ERRORS:
            if outgoing.exists() and not latest.exists():
                outgoing.move_to(latest)
            raise
