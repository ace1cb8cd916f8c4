"""Approximate aggregations using mergeable sketches, for histories too large to count exactly.

Stored distinct counts use theta sketches, and distinct counts over many small groups use sparse bitmaps. Unlike
HyperLogLog's running estimator, both depend only on the set of values, so duplicates, row order and partitioning do
not affect the estimate.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json, lit, percentile_approx

from stopwise.operators.density import DEFAULT_HORIZON_MINUTES, within_horizon
from stopwise.operators.enrich import in_clusters

# A sketch retains at most 2**13 hashes (64 KB), for a standard error of 1.1%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
WAIT_PERCENTILES = (50, 90, 99)

# Each bitmap level has 2**14 bits, for a standard error of at most 0.5%.
_LEVEL_BITS = 14
_LEVELS = 64 - _LEVEL_BITS
_STEPS_PER_LEVEL = 64


def _vehicle_sketch() -> Column:
    # Theta sketches ignore empty strings, so add a prefix to ensure that an empty id is counted.
    return expr(f"theta_sketch_agg(concat('#', vehicle_id), {SKETCH_BITS})")


def _values_per_bit() -> list[float]:
    """Build a lookup table of expected distinct values per set bit, indexed by set-bit count in 64ths of a level."""
    cardinalities = np.exp2(np.linspace(-20, 30, 5000))
    set_bits = -np.expm1(
        -cardinalities[:, None] / np.exp2(np.arange(1, _LEVELS + 1))
    ).sum(axis=1)
    return (
        np.interp(
            np.arange(0, set_bits[-1], 1 / _STEPS_PER_LEVEL),
            set_bits,
            cardinalities / set_bits,
        )
        .round(4)
        .tolist()
    )


def estimate_density(
    arrivals: DataFrame,
    clustered_stops: DataFrame,
    minutes: int = DEFAULT_HORIZON_MINUTES,
) -> DataFrame:
    """Return the exact prediction count and approximate distinct bus count in the horizon, per snapshot and cluster.

    Each vehicle hash sets one bit, with each level half as likely as the one below (Flajolet and Martin, 1985), and
    the estimate is derived from the number of set bits. Only non-zero 64-bit words are stored as rows, so a small
    group needs a few values, a very large one a few thousand, and neither allocates a sketch object.
    """
    hashed_arrivals = arrivals.where(within_horizon(minutes)).selectExpr(
        "pulled_at",
        "naptan_id",
        "IF(vehicle_id IS NULL, NULL, xxhash64(vehicle_id)) AS hash",
    )
    high_bits = f"shiftrightunsigned(hash, {_LEVEL_BITS})"
    word_key = f"shiftleft(bit_count({high_bits} ^ ({high_bits} - 1)), {_LEVEL_BITS}) + (hash & {(1 << _LEVEL_BITS) - 64})"
    bitmap_words = (
        in_clusters(hashed_arrivals, clustered_stops)
        .groupBy("pulled_at", "cluster_id", expr(word_key))
        .agg(
            expr("count(*) AS predictions"),
            expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"),
        )
    )
    cluster_counts = bitmap_words.groupBy("pulled_at", "cluster_id").agg(
        expr("sum(predictions) AS predictions"),
        expr("coalesce(sum(bit_count(bits)), 0) AS bits"),
    )
    lookup_index = expr(f"int(round(bits * {_STEPS_PER_LEVEL} / {1 << _LEVEL_BITS}))")
    bus_count = (
        col("bits")
        * from_json(lit(str(_values_per_bit())), "ARRAY<DOUBLE>")[lookup_index]
    )
    return cluster_counts.select(
        "pulled_at",
        "cluster_id",
        "predictions",
        F.round(bus_count).cast("bigint").alias("approx_buses"),
    )


def daily_fleet_sketches(arrivals: DataFrame, clustered_stops: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of vehicle ids for each cluster and UTC day."""
    clustered_arrivals = in_clusters(
        arrivals.where("vehicle_id IS NOT NULL"), clustered_stops
    )
    # The same vehicles appear in every snapshot, and deduplicating is much cheaper than sketching the duplicates.
    daily_vehicles = clustered_arrivals.selectExpr(
        "cluster_id", "date(pulled_at) AS utc_day", "vehicle_id"
    ).distinct()
    return daily_vehicles.groupBy("cluster_id", "utc_day").agg(
        _vehicle_sketch().alias("sketch")
    )


def roll_up_fleet(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicles per cluster and day, per cluster, per day and overall."""
    approx_vehicles = expr(
        f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS})) AS approx_vehicles"
    )
    return sketches.cube("cluster_id", "utc_day").agg(approx_vehicles)


def estimate_wait_quantiles(
    arrivals: DataFrame, clustered_stops: DataFrame
) -> DataFrame:
    """Estimate percentiles of the wait for the next bus at each cluster's stops, across all snapshots."""
    upcoming = arrivals.where("time_to_station >= 0")
    waits = upcoming.groupBy("pulled_at", "naptan_id").agg(
        F.min("time_to_station").alias("wait")
    )
    probabilities = [percentile / 100 for percentile in WAIT_PERCENTILES]
    summary = (
        in_clusters(waits, clustered_stops)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("waits"),
            percentile_approx("wait", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_cols = (
        f"quantiles[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(WAIT_PERCENTILES)
    )
    return summary.selectExpr("cluster_id", "waits", *percentile_cols)
