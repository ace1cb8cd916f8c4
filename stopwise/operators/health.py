"""Data quality checks for the feed's raw responses and landed snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from stopwise.functions.clock import epoch_micros, seconds_between
from stopwise.functions.ids import has_stop_id, has_vehicle_id
from stopwise.operators.enrich import with_pull_time
from stopwise.operators.ordering import aggregate_by_key_range, with_running_aggregate
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.timeline import Timeline
from stopwise.sources.feed import parse_bodies, with_verdicts

STALE_SECONDS = 60

_IS_REJECTED = "verdict IN ('failed', 'malformed')"


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response. Only rejected ones keep their ``body``; 'ok' ones get its SHA-256 ``digest``."""
    return with_verdicts(parse_bodies(responses)).withColumns(
        {
            "digest": expr("IF(verdict = 'ok', sha2(body, 256), NULL)"),
            "body": expr(f"IF({_IS_REJECTED}, body, NULL)"),
        }
    )


def rejected_responses(inspected: DataFrame) -> DataFrame:
    """Return the failed and malformed responses with their bodies."""
    rejected = inspected.where(_IS_REJECTED)
    return rejected.select(
        "response_id", "pulled_at", "received_at", "http_status", "verdict", "body"
    )


def flag_duplicate_and_late_responses(inspected: DataFrame) -> DataFrame:
    """Flag responses that duplicate an earlier page of the same pull, or arrived after a response to a newer pull."""
    page_key = ["pulled_at", "digest"]
    pages = inspected.where("digest IS NOT NULL").groupBy(*page_key)
    originals = pages.agg(
        F.min("response_id").alias("original_id"), count("*").alias("copies")
    ).where("copies > 1")
    pulls = inspected.groupBy("pulled_at").agg(
        epoch_micros("min(received_at)").alias("first_received")
    )
    pulls = with_running_aggregate(
        pulls, [desc("pulled_at")], "min", "first_received", "overtaken"
    )
    joined = checkpoint_with_size(originals).attach_to(
        checkpoint_with_size(pulls).attach_to(inspected, ["pulled_at"]),
        page_key,
        "left",
    )
    return joined.select(
        "response_id",
        "pulled_at",
        "verdict",
        "predictions",
        expr("coalesce(original_id < response_id, false) AS is_repeat"),
        coalesce(col("overtaken") < epoch_micros("received_at"), lit(False)).alias(
            "is_late"
        ),
    )


def compute_snapshot_quality(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each snapshot's gap since the previous pull, duplicates, missing values, stale rows and publish time."""
    # Maps each failure count column to the condition that valid rows satisfy.
    quality_checks = {
        "no_vehicle": has_vehicle_id(),
        "no_stop": has_stop_id(),
        "no_time": expr("time_to_station IS NOT NULL"),
        "stale_rows": expr(
            f"feed_ts IS NULL OR feed_ts >= pulled_at - INTERVAL {STALE_SECONDS} SECONDS"
        ),
    }
    distinct_rows = aggregate_by_key_range(
        arrivals, arrivals.columns, count("*").alias("copies")
    )
    counts = distinct_rows.groupBy("pulled_at").agg(
        expr("sum(copies) AS feed_rows"),
        expr("sum(copies - 1) AS repeated_rows"),
        *(
            F.sum(when(is_valid, 0).otherwise(col("copies"))).alias(name)
            for name, is_valid in quality_checks.items()
        ),
    )
    published = (
        runs.where("outcome = 'published'")
        .groupBy("pulled_at")
        .agg(F.min("finished_at").alias("published_at"))
    )
    report = counts.join(Timeline(arrivals).pulls(), "pulled_at").join(
        published, "pulled_at", "left"
    )
    gap = seconds_between("previous_at", "pulled_at").alias("gap_seconds")
    return with_pull_time(report).select(
        "pulled_at",
        "pull_time",
        gap,
        "feed_rows",
        "repeated_rows",
        *quality_checks,
        "published_at",
    )
