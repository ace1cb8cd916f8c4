"""Find stops that appear in the feed but not in the catalogue, and schedule their lookups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, count, expr

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.functions.ids import has_stop_id
from stopwise.operators.enrich import exclude_stops
from stopwise.operators.ordering import with_global_index
from stopwise.sources.lookup import (
    Lookup,
    get_latest_response_ids,
    parse_lookup_responses,
    parse_bulk_responses,
    stop_fields,
)
from stopwise.sources.schemas import STOP_COLUMNS
from stopwise.sources.workspace import checkpoint_rows

LOOKUPS_PER_RUN = 300
IDS_PER_REQUEST = 20
INITIAL_BACKOFF_SECONDS = 300
MAX_BACKOFF_SECONDS = 86_400

# Sort repeatedly failing ids last so that they do not starve the rest of the queue.
_QUEUE_ORDER = ["earlier_failures", "naptan_id"]


def find_new_stop_ids(feed: DataFrame, known_stops: DataFrame) -> DataFrame:
    """Return the distinct stop ids in ``feed`` that are missing from ``known_stops``."""
    return exclude_stops(
        feed.where(has_stop_id()).select("naptan_id").distinct(), known_stops
    )


def with_failure_counts(ids: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``earlier_failures``, the number of rows that each id has in the failure log."""
    counts = failures.groupBy("naptan_id").agg(count("*").alias("earlier_failures"))
    return ids.join(counts, "naptan_id", "left").fillna({"earlier_failures": 0})


def select_next_lookups(
    backlog: DataFrame, max_lookups: int = LOOKUPS_PER_RUN
) -> DataFrame:
    """Select up to ``max_lookups`` ids in queue order. The rest are deferred to later runs."""
    return backlog.orderBy(*_QUEUE_ORDER).limit(max_lookups)


def is_retry_due(now: datetime) -> Column:
    """Return a predicate for ids whose exponential backoff has elapsed, given ``attempts`` and last ``asked_at``."""
    backoff_seconds = f"least({INITIAL_BACKOFF_SECONDS} * pow(2, attempts - 1), {MAX_BACKOFF_SECONDS})"
    return expr(
        f"asked_at + {backoff_seconds} * INTERVAL 1 SECOND"
    ) <= utc_timestamp_literal(now)


def _batched_ids(backlog: DataFrame, size: int) -> DataFrame:
    queue = with_global_index(backlog, _QUEUE_ORDER, "place").rows
    return queue.groupBy(expr(f"place DIV {size} AS batch_no")).agg(
        expr("sort_array(collect_list(struct(place, naptan_id))).naptan_id AS ids")
    )


def build_request_batches(
    backlog: DataFrame, size: int = IDS_PER_REQUEST, ids_per_run: int = LOOKUPS_PER_RUN
) -> DataFrame:
    """Split the backlog, in queue order, into bulk requests of comma-separated ids and assign each to a run."""
    return _batched_ids(backlog, size).selectExpr(
        "batch_no",
        f"batch_no DIV {max(ids_per_run // size, 1)} AS run_no",
        "array_join(ids, ',') AS naptan_ids",
        "size(ids) AS id_count",
    )


def fetch_stops(ids: DataFrame, lookup: Lookup) -> DataFrame:
    """Look up each id once and add ``http_status``, ``is_good`` and the stop's details.

    The result is checkpointed, so reading it again does not repeat the requests.
    """
    ids = checkpoint_rows(ids)
    return checkpoint_rows(
        parse_lookup_responses(
            ids.join(lookup(ids.select("naptan_id")), "naptan_id", "left")
        )
    )


def fetch_stops_in_bulk(
    backlog: DataFrame, lookup: Lookup, size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Look up the whole backlog with one request per batch, and return each id's batch position and ``outcome``.

    The outcome is 'failed' unless the response is an array with one element per id. Given such an array, it is 'stored'
    if the element is an object, whose details are added, and 'missing' otherwise. Reading the result again does not
    repeat the requests.
    """
    batches = checkpoint_rows(
        _batched_ids(backlog, size).withColumn("naptan_ids", array_join("ids", ","))
    )
    requests = batches.selectExpr("naptan_ids AS naptan_id").distinct()
    responses = lookup(requests).withColumnRenamed("naptan_id", "naptan_ids")
    parsed = checkpoint_rows(
        parse_bulk_responses(batches.join(responses, "naptan_ids", "left"))
    )
    is_valid = "is_accepted AND size(items) = size(ids)"
    exploded = parsed.selectExpr(
        "batch_no",
        "http_status",
        f"IF({is_valid}, items, NULL) AS items",
        "posexplode(ids) AS (place, naptan_id)",
    ).withColumn("stop", expr("items[place]"))
    outcome = "CASE WHEN items IS NULL THEN 'failed' WHEN stop IS NULL THEN 'missing' ELSE 'stored' END AS outcome"
    return exploded.select(
        "naptan_id",
        "batch_no",
        expr("place + 1 AS item_no"),
        expr(outcome),
        *stop_fields("stop"),
        "http_status",
    )


def extract_found_stops(lookup_results: DataFrame) -> DataFrame:
    """Extract catalogue rows from the successful lookups."""
    return lookup_results.where("is_good").select(*STOP_COLUMNS)


def extract_stop_details(responses: DataFrame) -> DataFrame:
    """Extract the stop from each valid landed response. ``is_current`` marks the latest response for its id."""
    latest_ids = get_latest_response_ids(responses).selectExpr(
        "response_id", "true AS is_current"
    )
    valid = (
        parse_lookup_responses(responses.where("http_status = 200"))
        .where("is_good")
        .join(latest_ids, "response_id", "left")
    )
    return valid.selectExpr(
        "response_id",
        "fetched_at",
        *STOP_COLUMNS,
        "is_current IS NOT NULL AS is_current",
    )


def summarize_failures(responses: DataFrame, failures: DataFrame) -> DataFrame:
    """Return each failed id's failure count, last failure time and status, and whether it has succeeded since."""
    attempts = responses.selectExpr(
        "naptan_id",
        "fetched_at AS tried_at",
        "http_status",
        "NOT http_status <=> 200 AS failed",
    ).union(failures.selectExpr("naptan_id", "failed_at", "http_status", "true"))
    per_id = attempts.groupBy("naptan_id").agg(
        expr("count_if(failed) AS failures"),
        expr("max(IF(failed, struct(tried_at, http_status), NULL)) AS last_failure"),
        expr("max(IF(failed, NULL, tried_at)) AS last_success_at"),
    )
    return per_id.where("failures > 0").selectExpr(
        "naptan_id",
        "failures",
        "last_failure.tried_at AS last_failed_at",
        "last_failure.http_status AS last_status",
        "coalesce(last_success_at > last_failure.tried_at, false) AS succeeded_since",
    )
