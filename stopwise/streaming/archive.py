"""Streaming job that archives predictions, deduplicating them within and across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stopwise.operators.ordering import aggregate_by_key_range
from stopwise.sources.published import PublishedTable
from stopwise.sources.tables import Tables
from stopwise.streaming.base import StreamingJob, time_slot

PREDICTION_KEYS = ["vehicle_id", "naptan_id", "line_id", "feed_ts", "time_to_station"]


def _merge_duplicates(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Deduplicate predictions. Range partitioning on ``feed_ts`` means each task writes to only a few time slots."""
    return aggregate_by_key_range(
        stored.unionByName(new),
        ["feed_ts", *(name for name in PREDICTION_KEYS if name != "feed_ts")],
        F.min("first_pulled_at").alias("first_pulled_at"),
        F.max("last_pulled_at").alias("last_pulled_at"),
        F.sum("copies").alias("copies"),
    )


class PredictionArchive(StreamingJob):
    """Merges arrivals into an archive with one row per prediction.

    The archive is partitioned by event time (``feed_ts``), which all duplicates of a prediction share. Detecting a
    duplicate therefore reads a single partition, however late it arrives.
    """

    name = "prediction_archive"

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.archive = PublishedTable(
            spark,
            self.root,
            "vehicle_id STRING, naptan_id STRING, line_id STRING, feed_ts TIMESTAMP_NTZ, time_to_station BIGINT, "
            "first_pulled_at TIMESTAMP_NTZ, last_pulled_at TIMESTAMP_NTZ, copies BIGINT",
            time_slot("feed_ts"),
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        predictions = source.selectExpr(
            *PREDICTION_KEYS,
            "pulled_at AS first_pulled_at",
            "pulled_at AS last_pulled_at",
            "1L AS copies"
        )
        return predictions.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.merge(batch_df, _merge_duplicates, batch_id, regroup=False)

    def result(self) -> DataFrame:
        return self.archive.read()


def dedupe_predictions_stream(
    spark: SparkSession, tables_dir: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Archive each distinct prediction with its first and last pull times and its occurrence count."""
    return PredictionArchive(spark, output).run(
        Tables(spark, tables_dir).stream("arrivals"), live
    )
