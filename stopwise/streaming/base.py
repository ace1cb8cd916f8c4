"""Base classes for restartable streaming jobs whose results can be updated by arbitrarily late data.

A vehicle that has stopped reporting repeats day-old records and whole snapshots arrive late, so a watermark would
drop valid rows. Without one, Spark's state store would grow unbounded. State that grows over time is therefore
stored in tables partitioned by time slot, and each micro-batch reads and rewrites only the affected partitions.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopwise.sources.published import PublishedTable
from stopwise.sources.workspace import checkpoint_rows, resolve_output_folder

REFRESH_INTERVAL = "30 seconds"
SLOT_SECONDS = 900

# Sentinel slot for rows with a null timestamp. It sorts after every real slot.
_NULL_TIME_SLOT = 1 << 62


def time_slot(time_col: str) -> Column:
    """Return the index of the fixed-width time slot that contains the timestamp in ``time_col``."""
    return expr(
        f"coalesce(bigint({time_col} - TIMESTAMP_NTZ '1970-01-01') DIV {SLOT_SECONDS}, {_NULL_TIME_SLOT})"
    )


class StreamingJob(ABC):
    """Base class for streaming jobs. Restarting with the same ``output`` resumes without data loss or duplicates.

    ``name`` is the folder of the result table under ``output``, and the prefix of the job's other folders.
    """

    name: str

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.root = f"{self.output}/{self.name}"

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    def start(self, source: DataFrame, live: bool = True) -> StreamingQuery:
        """Start the query. Trigger every 30 seconds if ``live``, otherwise process all available data and stop."""
        trigger = (
            {"processingTime": REFRESH_INTERVAL} if live else {"availableNow": True}
        )
        return (
            self.writer(source)
            .option("checkpointLocation", f"{self.root}_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, source: DataFrame, live: bool = False) -> DataFrame:
        """Run the query until it has caught up (or until it is stopped, if ``live``) and return the result."""
        self.start(source, live).awaitTermination()
        return self.result()


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    key_cols = [name for name in new.columns if name != "copies"]
    return (
        stored.unionByName(new).groupBy(*key_cols).agg(F.sum("copies").alias("copies"))
    )


class FactStream(StreamingJob):
    """Maintains a table of distinct facts with their counts, and incrementally derives a result table from it.

    Counts can be merged in any order, so the result does not depend on batch boundaries. Subclasses declare the
    schema of each table and the timestamp column used to partition it into time slots.
    """

    fact_schema: str
    fact_time: str
    result_schema: str
    result_time: str

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        fact_count_schema = f"{self.fact_schema}, copies BIGINT"
        self.facts = PublishedTable(
            spark, f"{self.root}_facts", fact_count_schema, time_slot(self.fact_time)
        )
        self.results = PublishedTable(
            spark, self.root, self.result_schema, time_slot(self.result_time)
        )

    @abstractmethod
    def to_facts(self, source: DataFrame) -> DataFrame:
        """Filter and project the stream to the rows and columns needed to build facts."""

    def complete(self, batch_df: DataFrame) -> DataFrame:
        """Enrich a micro-batch into facts. Override for joins that must count keys first to salt the skewed ones."""
        return batch_df

    @abstractmethod
    def revise(self, changed_slots: list[int], batch_id: int) -> None:
        """Update the result table from the facts in ``changed_slots``."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return self.to_facts(source).writeStream.foreachBatch(self.absorb)

    def result(self) -> DataFrame:
        return self.results.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Replays are idempotent: each table skips a batch it has already committed."""
        facts = self.complete(batch_df)
        self.facts.merge(
            facts.groupBy(*facts.columns).agg(count("*").alias("copies")),
            _merge_counts,
            batch_id,
        )
        if changed_slots := self.facts.last_commit().changed:
            self.revise(changed_slots, batch_id)


class RollupStream(FactStream):
    """A fact stream whose results for a time slot depend only on the facts in that slot."""

    @abstractmethod
    def derive(self, facts: DataFrame) -> DataFrame:
        """Aggregate the fact counts of entire time slots into result rows."""

    def revise(self, changed_slots: list[int], batch_id: int) -> None:
        self.results.replace_partitions(
            self.results.regrouped(self.derive(self.facts.read(changed_slots))),
            changed_slots,
            batch_id,
        )


class IntervalStream(FactStream):
    """A fact stream whose results are time intervals. An interval may span slots and is stored in its last one.

    The ``progress`` table holds the state of each interval at the end of every slot it spans. A micro-batch resumes
    from the state in the slot before its oldest row and reads facts only from that slot onwards, however long ago
    the intervals started.
    """

    progress_schema: str
    result_time = "last_at"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.progress = PublishedTable(
            spark, f"{self.root}_progress", self.progress_schema, time_slot("last_at")
        )

    @abstractmethod
    def extend(
        self, prior_intervals: DataFrame, prior_facts: DataFrame, facts: DataFrame
    ) -> DataFrame:
        """Extend ``prior_intervals``, the state as of the slot of ``prior_facts``, with all later ``facts``.

        Return one row per interval and slot, with the columns of both the progress and result tables and a
        ``goes_on`` flag that is true if the interval continues past that slot.
        """

    def revise(self, changed_slots: list[int], batch_id: int) -> None:
        affected_slots = self.facts.keys(since=min(changed_slots))
        prior_slots = [
            slot
            for slot in [self.facts.last_key(before=min(changed_slots))]
            if slot is not None
        ]
        intervals = self.extend(
            self.progress.read(prior_slots),
            self.facts.read(prior_slots),
            self.facts.read(affected_slots),
        )
        intervals = checkpoint_rows(self.progress.regrouped(intervals))
        self.progress.replace_partitions(
            intervals.where(time_slot("last_at") >= min(changed_slots)),
            affected_slots,
            batch_id,
        )
        self.results.replace_partitions(
            intervals.where("NOT goes_on"), prior_slots + affected_slots, batch_id
        )
