"""Jobs that validate, enrich and publish feed snapshots."""

import logging
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stopwise.functions.clock import from_micros, utc_timestamp_literal, to_micros
from stopwise.operators import enrich, health
from stopwise.operators.sizing import Sized, run_concurrently
from stopwise.sources.feed import FeedFolder, explode_predictions
from stopwise.sources.files import CSV_WITH_HEADER, KEEP_EMPTY_STRINGS
from stopwise.sources.fixed_place import LatestSnapshotFolder
from stopwise.sources.published import PublishedTable, publish
from stopwise.sources.snapshots import LandedHistory, snapshot_keys, snapshot_table
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import resolve_output_folder, materialize_as_parquet

SNAPSHOTS_PER_COMMIT = 1440
OUTCOME_SCHEMA = "pulled_at TIMESTAMP_NTZ, predictions BIGINT, outcome STRING, finished_at TIMESTAMP_NTZ"

log = logging.getLogger(__name__)


def csv_snapshots(spark: SparkSession, output: str) -> PublishedTable:
    """Return the table of enriched snapshots that :func:`enrich_feed_job` publishes under ``output``."""
    return snapshot_table(spark, f"{output}/csv_snapshots", file_format=CSV_WITH_HEADER)


def _build_directory_rows(clustered: DataFrame, stops: DataFrame) -> Sized:
    return enrich.expand_directory(enrich.build_stop_directory(clustered, stops))


def _record_outcomes(inspected: DataFrame, outcome: Column, output: str) -> None:
    pull_outcomes = inspected.groupBy("pulled_at").agg(
        F.sum("predictions").alias("predictions"),
        outcome.alias("outcome"),
        utc_timestamp_literal(datetime.now(timezone.utc)).alias("finished_at"),
    )
    PublishedTable(inspected.sparkSession, f"{output}/outcomes", OUTCOME_SCHEMA).append(
        pull_outcomes
    )


def enrich_feed_job(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Enrich raw feed pulls with coordinates, cluster and local pull time, and publish them as CSV snapshots.

    Reads the JSON files in ``feed_folder`` if given, otherwise ``feed_responses``. Writes ``csv_snapshots``, whose
    newest partition serves as the latest snapshot, and ``rejected_responses``, and appends one row per pull and
    attempt to ``outcomes``. Pulls without predictions are not published, and a rerun overwrites its own snapshots.
    """
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    responses = (
        FeedFolder(spark, feed_folder).responses()
        if feed_folder
        else tables["feed_responses"]
    )
    inspected, stop_directory = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            health.inspect_responses(responses).drop("digest")
        ),
        lambda: _build_directory_rows(tables["clustered_stops"], tables["stops"]),
    )
    publish(health.rejected_responses(inspected), f"{output}/rejected_responses")
    enriched = enrich.require_clusters(
        enrich.enrich_for_storage(explode_predictions(inspected), stop_directory)
    )
    snapshots = csv_snapshots(spark, output)
    keys = snapshot_keys(inspected.where("verdict = 'ok'"))
    try:
        snapshots.replace_partitions(enriched, keys)
    except Exception:
        _record_outcomes(inspected, lit("failed"), output)
        raise
    outcome_sql = """CASE WHEN any(verdict = 'ok') THEN 'published'
                      WHEN any(verdict = 'empty') THEN 'empty'
                      ELSE 'failed' END"""
    _record_outcomes(inspected, expr(outcome_sql), output)
    return snapshots.read(keys, **KEEP_EMPTY_STRINGS)


def _batch_contiguous_keys(
    keys: list[int], pending_keys: set[int], batch_size: int
) -> list[list[int]]:
    """Group pending keys into batches of at most ``batch_size``, contiguous in ``keys`` so each is one range filter."""
    batches: list[list[int]] = [[]]
    for key in keys:
        if key not in pending_keys or len(batches[-1]) == batch_size:
            batches.append([])
        if key in pending_keys:
            batches[-1].append(key)
    return [batch for batch in batches if batch]


def enrich_arrival_history(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    redo: Iterable[datetime | str] = (),
    snapshots_per_commit: int = SNAPSHOTS_PER_COMMIT,
) -> DataFrame:
    """Backfill the arrival history with coordinates and clusters into the ``history`` table.

    Snapshots are committed in batches, each only after it is fully written. A later run resumes with the uncommitted
    snapshots and reprocesses those whose pull timestamps are in ``redo``.
    """
    tables = Tables(spark, tables_dir)
    landed = LandedHistory(tables, output)
    keys = landed.keys()
    history = snapshot_table(spark, f"{resolve_output_folder(spark, output)}/history")
    redo_keys = {
        to_micros(datetime.fromisoformat(str(pulled_at))) for pulled_at in redo
    }
    pending_keys = set(keys).difference(history.keys()) | redo_keys
    stop_directory = (
        _build_directory_rows(tables["clustered_stops"], tables["stops"])
        if pending_keys
        else None
    )
    for batch in _batch_contiguous_keys(keys, pending_keys, snapshots_per_commit):
        start = from_micros(batch[0])
        end = from_micros(batch[-1])
        history.replace_partitions(
            enrich.enrich_for_storage(landed.between(start, end), stop_directory), batch
        )
        log.info("Completed %d snapshots from %s to %s", len(batch), start, end)
    return history.read()


def export_latest_snapshot(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the latest published snapshot as a compact CSV and promote it to ``latest``.

    That directory contains only the current snapshot, so any CSV reader can use it. If promotion fails, the job raises
    and the previous snapshot stays in place. It also stays in place if nothing has been published yet.
    """
    tables = Tables(spark, tables_dir)
    latest_folder = LatestSnapshotFolder(spark, resolve_output_folder(spark, output))
    snapshot = LandedHistory(tables, output).latest_published()
    if snapshot.isEmpty():
        return latest_folder.read().limit(0)
    stop_directory = _build_directory_rows(
        tables["clustered_stops"], enrich.filter_to_stops(tables["stops"], snapshot)
    )
    latest_folder.promote(
        enrich.select_compact_columns(
            enrich.enrich_with_directory(snapshot, stop_directory)
        )
    )
    return latest_folder.read()


def feed_response_audit(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw responses, flag duplicate and late ones, and write failed and malformed ones to ``quarantine``."""
    inspected = materialize_as_parquet(
        health.inspect_responses(Tables(spark, tables_dir)["feed_responses"]).drop(
            "items"
        )
    )
    publish(
        health.rejected_responses(inspected),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )
    return health.flag_duplicate_and_late_responses(inspected)
