"""Validation of each stop's catalogue position against the stops that buses serve just before and after it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from stopwise.functions.geo import COORDINATE_COLUMNS, distance_km
from stopwise.operators.network import hops
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    Sized,
    estimate_group_sizes,
    checkpoint_with_size,
)
from stopwise.sources.workspace import checkpoint_rows

SUSPECT_DISTANCE_KM = 2


def _distance_between_km(left: str, right: str) -> Column:
    return distance_km(
        f"{left}.latitude",
        f"{left}.longitude",
        f"{right}.latitude",
        f"{right}.longitude",
    )


def _estimate_coordinate(axis: str) -> Column:
    """Interpolate a coordinate between the most frequent previous and next stops, weighted by running time.

    If those two are too far apart, one of them is misplaced, so use the one nearer to the neighbours' median position.
    """
    time_fraction = (
        "coalesce(try_divide(before.seconds, before.seconds + after.seconds), 0.5D)"
    )
    interpolated = f"before.{axis} + {time_fraction} * (after.{axis} - before.{axis})"
    clamped = expr(f"array_sort(array(before.{axis}, {interpolated}, after.{axis}))[1]")
    can_interpolate = (
        _distance_between_km("before", "after") <= 2 * SUSPECT_DISTANCE_KM
    ) & expr("abs(after.longitude - before.longitude) < 180")
    use_next_stop = col("before").isNull() | (
        _distance_between_km("after", "middle")
        < _distance_between_km("before", "middle")
    )
    return (
        when(can_interpolate, clamped)
        .when(use_next_stop, col("after")[axis])
        .otherwise(col("before")[axis])
    )


def _with_positions(pairs_df: DataFrame, positions: Sized) -> DataFrame:
    """Add the positions of each stop (``own``) and its neighbour (``theirs``), and partition the pairs by stop.

    Partitions are bounded in size and can be aggregated without another shuffle. Stops with very many neighbours are
    salted.
    """
    partitioner = SkewAwarePartitioner(estimate_group_sizes(pairs_df, ["naptan_id"]))
    pairs_df = positions.like(positions.rows.toDF("neighbour", "theirs")).attach_to(
        pairs_df, ["neighbour"], "left"
    )
    pairs_df = partitioner.gather(pairs_df, xxhash64("neighbour"))
    if positions.is_small:
        return pairs_df.join(positions.join_side(), "naptan_id", "left")
    own_positions_df = (
        positions.rows
        if partitioner.hot is None
        else partitioner.in_every_piece(positions.rows)
    )
    join_keys = own_positions_df.drop("own").columns
    return pairs_df.join(
        own_positions_df.repartition(partitioner.tasks, *join_keys).hint("merge"),
        join_keys,
        "left",
    )


def check_positions(arrivals_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return one row per stop that appears in a hop, with a ``verdict`` on its latest position and an estimated one.

    A stop is 'unplaced' if it has no position, 'unchecked' if none of its neighbours has one, 'suspect' if the nearest
    is more than 2 km away, and 'plausible' otherwise. The estimate uses only the neighbours' positions.
    """
    latest_position = expr("max(struct(added_at, latitude, longitude)) AS own")
    positions = checkpoint_with_size(
        filter_valid_points(stops_df).groupBy("naptan_id").agg(latest_position)
    )
    by_link = hops(arrivals_df).groupBy("from_stop", "to_stop")
    links_df = by_link.agg(expr("count(*) AS hops"), expr("avg(seconds) AS seconds"))
    both_directions = "stack(2, to_stop, from_stop, true, from_stop, to_stop, false) AS (naptan_id, neighbour, comes_before)"
    pairs_df = _with_positions(
        checkpoint_rows(links_df.selectExpr(both_directions, "hops", "seconds")),
        positions,
    )

    ranked_neighbour = (
        "struct(hops, neighbour, seconds, theirs.latitude, theirs.longitude)"
    )
    neighbours_df = pairs_df.groupBy(
        "naptan_id", "piece", "neighbour", "own", "theirs"
    ).agg(
        expr(
            f"max(IF(theirs IS NOT NULL AND comes_before, {ranked_neighbour}, NULL)) AS before"
        ),
        expr(
            f"max(IF(theirs IS NOT NULL AND NOT comes_before, {ranked_neighbour}, NULL)) AS after"
        ),
    )
    stop_stats_df = neighbours_df.groupBy("naptan_id", "own").agg(
        count("theirs").alias("neighbours"),
        F.min(_distance_between_km("own", "theirs")).alias("gap_km"),
        F.max("before").alias("before"),
        F.max("after").alias("after"),
        struct(
            *(
                percentile_approx(f"theirs.{axis}", 0.5).alias(axis)
                for axis in COORDINATE_COLUMNS
            )
        ).alias("middle"),
    )
    verdict = f"""CASE WHEN own IS NULL THEN 'unplaced'
                       WHEN neighbours = 0 THEN 'unchecked'
                       WHEN gap_km > {SUSPECT_DISTANCE_KM} THEN 'suspect'
                       ELSE 'plausible' END AS verdict"""
    estimates = (
        _estimate_coordinate(axis).alias(f"estimated_{axis}")
        for axis in COORDINATE_COLUMNS
    )
    return stop_stats_df.select(
        "naptan_id",
        "own.latitude",
        "own.longitude",
        "neighbours",
        "gap_km",
        expr(verdict),
        *estimates,
    )
