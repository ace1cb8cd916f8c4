"""Sessionise the feed's overlapping predictions into stop calls, one for each time a bus serves a stop."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    row_number,
    when,
    xxhash64,
)

from stopwise.functions.clock import period_start, seconds_between
from stopwise.operators import sizing
from stopwise.operators.network import ITINERARY_HORIZON_SECONDS
from stopwise.operators.sightings import VISIT_KEYS, traceable
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    find_hot_groups,
    estimate_group_sizes,
)
from stopwise.sources.workspace import checkpoint_rows

CALL_GAP_SECONDS = 120

_TIME_BUCKET_MINUTES = 60


def _is_call_start(expected_at_col: str) -> Column:
    """Return true where ``expected_before`` is null or more than ``CALL_GAP_SECONDS`` from the expected time."""
    return when(
        F.abs(seconds_between("expected_before", expected_at_col)) <= CALL_GAP_SECONDS,
        False,
    ).otherwise(True)


def _sessionise_by_chunk(predictions: DataFrame) -> DataFrame:
    """Find the calls within each visit and chunk (``piece``), flagging the chunk's ``is_first`` and ``is_last`` calls.

    All windows use the same ordering, so the rows are sorted only once.
    """
    window = Window.partitionBy(*VISIT_KEYS, "piece").orderBy(
        "feed_ts", "time_to_station", asc_nulls_last("line_id")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = (
        predictions.withColumn("reported_before", lag("feed_ts").over(window))
        .where("feed_ts IS DISTINCT FROM reported_before")
        .withColumn(
            "expected_at", expr("feed_ts + time_to_station * INTERVAL 1 SECOND")
        )
        .withColumn("expected_before", lag("expected_at").over(window))
        .withColumn("report_no", row_number().over(window))
        .withColumn("opens", _is_call_start("expected_at"))
    )
    call_start = last(
        expr("IF(opens, struct(feed_ts, expected_at, report_no), NULL)"),
        ignorenulls=True,
    )
    with_boundaries = reports.withColumns(
        {
            "opening": call_start.over(running_window),
            "next_opens": lead("opens").over(window),
        }
    )
    return with_boundaries.where("next_opens IS NOT FALSE").selectExpr(
        *VISIT_KEYS,
        "opening",
        "struct(feed_ts, expected_at, time_to_station, line_id) AS closing",
        "report_no - opening.report_no + 1L AS reports",
        "opening.report_no = 1 AS is_first",
        "next_opens IS NULL AS is_last",
    )


def _merge_adjacent_calls(partial_calls: DataFrame, scope: Column) -> DataFrame:
    """Merge consecutive partial calls per visit and ``scope`` if their boundary reports have close expected times.

    Only the last call in a chunk (``is_last``) can be merged with the next one.
    """
    window = Window.partitionBy(*VISIT_KEYS, "scope").orderBy("opening.feed_ts")
    return (
        partial_calls.withColumn("scope", scope)
        .withColumn(
            "expected_before",
            lag(expr("IF(is_last, closing.expected_at, NULL)")).over(window),
        )
        .withColumn(
            "call_no", count_if(_is_call_start("opening.expected_at")).over(window)
        )
        .groupBy(*VISIT_KEYS, "scope", "call_no")
        .agg(
            F.min("opening").alias("opening"),
            F.max("closing").alias("closing"),
            F.sum("reports").alias("reports"),
        )
    )


def _sessionise_by_hour(predictions: DataFrame) -> DataFrame:
    """Sessionise visits too large for one task by hour. Only each hour's first and last calls can merge across hours."""
    soonest = predictions.groupBy(*VISIT_KEYS, "feed_ts").agg(
        expr(
            "min(struct(time_to_station, line_id IS NULL AS has_no_line, line_id)) AS best"
        )
    )
    hour = period_start("feed_ts", _TIME_BUCKET_MINUTES).alias("piece")
    hourly_calls = _sessionise_by_chunk(
        soonest.select(
            *VISIT_KEYS, hour, "feed_ts", "best.time_to_station", "best.line_id"
        )
    )
    return _merge_adjacent_calls(
        hourly_calls, expr("IF(is_first OR is_last, NULL, opening.feed_ts)")
    )


def stop_calls(arrivals: DataFrame) -> DataFrame:
    """Return one row per vehicle call at a stop, with its final arrival estimate and the slip from the first estimate.

    A report is the soonest prediction, within half an hour either way, for a vehicle, stop and feed timestamp across
    all snapshots. Consecutive reports belong to the same call unless their expected arrival times differ by more
    than two minutes.

    The feed is shuffled once, by vehicle, because the rows of an itinerary compress well together. Vehicles with too
    many rows for one task are further partitioned by stop. If a single stop is still too large, it is sessionised by
    hour, so even a shuttle's full history at its terminus is spread across tasks. Size estimates affect only the
    execution strategy, not the result.
    """
    predictions = (
        traceable(arrivals)
        .where("feed_ts IS NOT NULL")
        .select(*VISIT_KEYS, "line_id", "feed_ts", "time_to_station")
    )
    predictions = predictions.where(
        col("time_to_station").between(
            -ITINERARY_HORIZON_SECONDS, ITINERARY_HORIZON_SECONDS
        )
    )
    visit_sizes = checkpoint_rows(estimate_group_sizes(predictions, VISIT_KEYS))
    partitioner = SkewAwarePartitioner(
        visit_sizes.groupBy("vehicle_id").agg(F.sum("group_rows").alias("group_rows"))
    )
    regular = predictions
    skewed = predictions.limit(0)
    if (
        partitioner.hot is not None
        and (hot_visits := find_hot_groups(visit_sizes, sizing.TASK_ROWS)) is not None
    ):
        regular, skewed = (
            predictions.join(hot_visits, VISIT_KEYS, how)
            for how in ("left_anti", "left_semi")
        )
    calls = _sessionise_by_chunk(partitioner.gather(regular, xxhash64("naptan_id")))
    return calls.unionByName(
        _sessionise_by_hour(skewed), allowMissingColumns=True
    ).select(
        *VISIT_KEYS,
        expr("opening.feed_ts AS first_report_at"),
        expr("closing.feed_ts AS last_report_at"),
        "reports",
        "closing.line_id",
        expr("closing.expected_at AS arrival_at"),
        expr("closing.time_to_station AS lead_seconds"),
        seconds_between("opening.expected_at", "closing.expected_at").alias(
            "slip_seconds"
        ),
    )
