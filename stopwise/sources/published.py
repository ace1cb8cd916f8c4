"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, and its append mode duplicates rows on a
rerun. Here each write goes to a new folder, and a small commit record, written last, lists the folders that make up
the table. Data is never overwritten or deleted, so reads already in progress are unaffected::

    <root>/data/<write>/[part=<key>/]...
    <root>/commits/<version>.json
    <root>/version

Write cost does not grow with the table's history. ``version`` points to the latest commit, and each commit lists
folders only for the pages (groups of partitions) that it changes. Concurrent writers are not supported.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources.files import PARQUET, FileFormat, Location
from stopwise.sources.workspace import checkpoint_rows

PUBLISH_ATTEMPTS = 5
FIRST_RETRY_SECONDS = 0.1
APPENDS_PER_MERGE = 16

STORAGE_ERRORS = (OSError, Py4JJavaError)

_PART = "part"
_ONLY_PART = 0

log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when fully staged data cannot be published. The table is left unchanged."""


def publish_with_retries(publish_fn: Callable[[], None], place: str) -> None:
    """Run an idempotent step that publishes data at ``place``, retrying storage errors with exponential backoff."""
    for attempt in range(1, PUBLISH_ATTEMPTS + 1):
        try:
            return publish_fn()
        except STORAGE_ERRORS as error:
            log.warning("Attempt %d to publish %s failed: %s", attempt, place, error)
            if attempt == PUBLISH_ATTEMPTS:
                raise PublishError(
                    f"Gave up publishing {place} after {attempt} attempts"
                ) from error
            time.sleep(FIRST_RETRY_SECONDS * 2 ** (attempt - 1))


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Partitions are grouped into pages of ``keys_per_page`` keys. ``pages`` maps each page to the version whose commit
    lists its folders, and ``folders`` holds that listing, by partition, for the pages changed in this version.
    ``writes`` counts the appends that make up the table.
    """

    version: int = 0
    pages: dict[int, int] = field(default_factory=dict)
    folders: dict[int, list[str]] = field(default_factory=dict)
    changed: list[int] = field(default_factory=list)
    batch_id: int = -1
    writes: int = 0
    keys_per_page: int = 1
    schema: str = ""
    file_format: FileFormat = PARQUET


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


@dataclass(frozen=True, eq=False)
class PublishedTable:
    """A versioned table stored under ``root`` with an explicit ``schema``.

    ``partition`` computes an integer partition key for each row, such as its snapshot or time slot. Commits list the
    keys, so their number should grow with time rather than row count, and ``keys_per_page`` should span about a day.

    Every write accepts an optional streaming ``batch_id`` and is a no-op if that batch is already committed.
    """

    spark: SparkSession
    root: str
    schema: str
    partition: Column | None = None
    file_format: FileFormat = PARQUET
    keys_per_page: int = 96

    def last_commit(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been published."""
        version = self._noted_version()
        while self._record(version + 1).exists():
            version += 1
        return self._commit(version) if version else Commit()

    def folders(self) -> dict[int, list[str]]:
        """Return the data folders of every published partition."""
        commit = self.last_commit()
        return self._folders(commit, commit.pages)

    def keys(self, since: int | None = None) -> list[int]:
        """Return the sorted keys of published partitions, including empty ones, optionally from ``since`` onwards."""
        commit = self.last_commit()
        pages = (
            page
            for page in commit.pages
            if since is None or page >= since // self.keys_per_page
        )
        return sorted(
            key for key in self._folders(commit, pages) if since is None or key >= since
        )

    def last_key(self, before: int | None = None) -> int | None:
        """Return the largest published partition key, optionally below ``before``, or None if there is none."""
        commit = self.last_commit()
        for page in sorted(commit.pages, reverse=True):
            if before is None or page * self.keys_per_page < before:
                if keys := [
                    key
                    for key in self._folders(commit, [page])
                    if before is None or key < before
                ]:
                    return max(keys)
        return None

    def read(self, keys: Iterable[int] | None = None, **options: str) -> DataFrame:
        """Read the published rows, optionally restricted to the partitions in ``keys``."""
        if keys is None:
            folder_lists = self.folders().values()
        else:
            keys = list(keys)
            folders_by_key = self._folders(self.last_commit(), self._pages_of(keys))
            folder_lists = (folders_by_key.get(key, []) for key in keys)
        return self._read_folders(
            (folder for folders in folder_lists for folder in folders), **options
        )

    def holds_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch is already committed. Spark replays only the last batch, so an older id raises."""
        return self._is_replay(self.last_commit(), batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table."""
        before = self.last_commit()
        self._write(Commit(before.version, batch_id=before.batch_id), df, batch_id)

    def replace_partitions(
        self, df: DataFrame, keys: Iterable[int], batch_id: int | None = None
    ) -> None:
        """Truncate the partitions in ``keys`` and append ``df``, keeping the data in all other partitions."""
        before, keys = self.last_commit(), list(keys)
        existing = self._folders(before, self._pages_of(keys))
        self._write(
            before,
            df,
            batch_id,
            keys,
            {folder for key in keys for folder in existing.get(key, [])},
        )

    def append(
        self, df: DataFrame, batch_id: int | None = None, keys: Iterable[int] = ()
    ) -> None:
        """Append ``df``. The partitions in ``keys`` are marked as published even if they receive no rows.

        Unpartitioned tables use tiered compaction, so both the folder count and the number of times a row is
        rewritten grow logarithmically with the number of appends.
        """
        before = self.last_commit()
        tiers = 0
        compacted = []
        while (
            self.partition is None
            and (before.writes + 1) % APPENDS_PER_MERGE ** (tiers + 1) == 0
        ):
            tiers += 1
        if tiers:
            compacted = before.folders[_ONLY_PART][-tiers * (APPENDS_PER_MERGE - 1) :]
            df = (
                self._read_folders(compacted)
                .union(df.to(StructType.fromDDL(self.schema)))
                .hint("rebalance")
            )
        self._write(before, df, batch_id, keys, set(compacted))

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

        Disable ``regroup`` to skip the rebalance if ``merge_fn`` already leaves few table partitions in each task.
        """
        before = self.last_commit()
        if self._is_replay(before, batch_id):
            return
        if self.partition is None:
            return self.replace(merge_fn(self.read(), df), batch_id)
        keys = []
        if before.pages:
            df = checkpoint_rows(df)
            keys = [row[0] for row in df.select(self.partition).distinct().collect()]
        merged = merge_fn(self.read(keys), df)
        self.replace_partitions(
            self.regrouped(merged) if regroup else merged, keys, batch_id
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by partition key so that each task does not write a file to every partition."""
        return df.withColumn(_PART, self.partition).hint("rebalance", _PART).drop(_PART)

    def unused_paths(self) -> list[str]:
        """Return the unreferenced paths left by superseded or aborted writes.

        A retention policy may delete these paths once they are older than any running read or write.
        """
        commit = self.last_commit()
        used = {
            folder.partition("/")[0]
            for paths in self._folders(commit, commit.pages).values()
            for folder in paths
        }
        used |= {
            _commit_file_name(version)
            for version in (commit.version, *commit.pages.values())
        }
        dirs = (f"{self.root}/data", f"{self.root}/commits")
        return [
            f"{path}/{name}"
            for path in dirs
            for name in Location(self.spark, path).children()
            if name not in used
        ]

    def _record(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/commits/{_commit_file_name(version)}")

    def _noted_version(self) -> int:
        """Return the version hint, which may be stale. List the commits only if the hint is missing or unreadable."""
        hint_file = Location(self.spark, f"{self.root}/version")
        if hint_file.exists():
            with suppress(ValueError, *STORAGE_ERRORS):
                return int(hint_file.read_text())
        names = Location(self.spark, f"{self.root}/commits").children()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _commit(self, version: int) -> Commit:
        record = json.loads(self._record(version).read_text())
        int_keyed = {
            name: {int(key): value for key, value in record[name].items()}
            for name in ("pages", "folders")
        }
        return Commit(
            **record | int_keyed | {"file_format": FileFormat(**record["file_format"])}
        )

    def _pages_of(self, keys: Iterable[int]) -> set[int]:
        return {key // self.keys_per_page for key in keys}

    def _folders(self, commit: Commit, pages: Iterable[int]) -> dict[int, list[str]]:
        """Return the data folders of every partition in the given pages."""
        page_versions = {
            page: commit.pages[page] for page in pages if page in commit.pages
        }
        return {
            key: folders
            for version in set(page_versions.values())
            for key, folders in (
                commit if version == commit.version else self._commit(version)
            ).folders.items()
            if page_versions.get(key // self.keys_per_page) == version
        }

    def _read_folders(self, folders: Iterable[str], **options: str) -> DataFrame:
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        return self.file_format.read(self.spark, self.schema, paths, **options)

    def _is_replay(self, commit: Commit, batch_id: int | None) -> bool:
        if batch_id is not None and batch_id < commit.batch_id:
            raise RuntimeError(
                f"{self.root} holds batch {commit.batch_id}, not {batch_id}: was the checkpoint lost?"
            )
        return batch_id == commit.batch_id

    def _write(
        self,
        before: Commit,
        df: DataFrame,
        batch_id: int | None,
        declared_keys: Iterable[int] = (),
        superseded: set[str] = frozenset(),
    ) -> None:
        if self._is_replay(before, batch_id):
            return
        added = {**{key: [] for key in declared_keys}, **self._stage(df)}
        pages = self._pages_of(added)
        version = before.version + 1
        existing = self._folders(before, pages)
        commit = Commit(
            version,
            pages=before.pages | dict.fromkeys(pages, version),
            folders={
                key: [
                    folder
                    for folder in existing.get(key, [])
                    if folder not in superseded
                ]
                + added.get(key, [])
                for key in sorted(existing.keys() | added.keys())
            },
            changed=sorted(added),
            batch_id=before.batch_id if batch_id is None else batch_id,
            writes=before.writes + 1,
            keys_per_page=self.keys_per_page,
            schema=self.schema,
            file_format=self.file_format,
        )
        publish_with_retries(lambda: self._promote(commit), self.root)
        with suppress(*STORAGE_ERRORS):
            Location(self.spark, f"{self.root}/version").write_text(
                str(version), replace=True
            )

    def _stage(self, df: DataFrame) -> dict[int, list[str]]:
        """Write uncommitted data files and return their folders by partition key."""
        write_id = uuid.uuid4().hex
        folder = f"{self.root}/data/{write_id}"
        if self.partition is None:
            self.file_format.writer(df.to(StructType.fromDDL(self.schema))).save(folder)
            return {_ONLY_PART: [write_id]}
        keyed = df.withColumn(_PART, self.partition).to(
            StructType.fromDDL(f"{self.schema}, {_PART} BIGINT")
        )
        self.file_format.writer(keyed).partitionBy(_PART).save(folder)
        partition_dirs = [
            child
            for child in Location(self.spark, folder).children()
            if child.startswith(f"{_PART}=")
        ]
        return {
            int(dir_name.partition("=")[2]): [f"{write_id}/{dir_name}"]
            for dir_name in partition_dirs
        }

    def _promote(self, commit: Commit) -> None:
        """Commit a staged write. Idempotent, so it can be retried after a failure at any point."""
        commit_json = json.dumps(asdict(commit))
        commit_file = self._record(commit.version)
        if commit_file.exists() and commit_file.read_text() == commit_json:
            return
        temp_file = Location(
            self.spark, f"{self.root}/commits/{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(commit_json)
        temp_file.move_to(commit_file)


def publish(df: DataFrame, root: str) -> PublishedTable:
    """Overwrite the Parquet table under ``root`` with ``df``, using the DataFrame's schema."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    table = PublishedTable(df.sparkSession, root, schema)
    table.replace(df)
    return table


def open_published(spark: SparkSession, root: str) -> PublishedTable:
    """Open a published table for reading, using the schema and file format of its latest commit."""
    commit = PublishedTable(spark, root, schema="").last_commit()
    if not commit.version:
        raise FileNotFoundError(f"Nothing has been published under {root}")
    return PublishedTable(
        spark, root, commit.schema, None, commit.file_format, commit.keys_per_page
    )


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows of a table published by a batch or streaming job."""
    return open_published(spark, root).read()
