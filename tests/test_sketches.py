from bisect import bisect_left, bisect_right

import pytest

from stopwise.jobs.fleet import approx_fleet_rollup
from stopwise.operators import sketches
from stopwise.plans.density import approx_density_history, approx_wait_quantiles
from stopwise.plans.shared_sql import PLACED_SQL
from stopwise.sources.published import read_published
from tests.odd_tables import populate_tables, make_edge_case_rows
from tests.support import assert_same_rows, create_df, collect_rows, run_sql


def test_small_groups_are_counted_exactly(spark, tables):
    query = f"""WITH {PLACED_SQL} SELECT pulled_at, cluster_id, count(*), count(DISTINCT vehicle_id)
        FROM placed WHERE time_to_station <= 600 GROUP BY ALL"""
    populate_tables(tables, make_edge_case_rows())
    assert_same_rows(
        approx_density_history(spark, tables.path), run_sql(query, tables.path)[1]
    )


def test_all_fleet_rollup_levels_can_be_derived_from_stored_sketches(
    spark, sample_dir, output
):
    query = f"""WITH {PLACED_SQL} SELECT cluster_id, pulled_at::DATE AS utc_day, count(DISTINCT vehicle_id)
        FROM placed WHERE vehicle_id IS NOT NULL GROUP BY CUBE (cluster_id, utc_day)"""
    expected = run_sql(query, sample_dir)[1]
    assert_same_rows(approx_fleet_rollup(spark, sample_dir, output), expected)
    assert_same_rows(
        sketches.roll_up_fleet(read_published(spark, f"{output}/fleet_sketches")),
        expected,
    )


def test_large_fleet_sketch_is_bounded_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    clustered_stops_df = create_df(
        spark, [("A", 1)], "naptan_id STRING, cluster_id BIGINT"
    )

    def estimate_fleet_size(num_rows: int, num_partitions: int) -> int:
        arrivals_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "TIMESTAMP_NTZ '2025-10-23' AS pulled_at",
            "string(id % 100000) AS vehicle_id",
            "'A' AS naptan_id",
        )
        daily_sketches_df = sketches.daily_fleet_sketches(
            arrivals_df, clustered_stops_df
        )
        assert len(daily_sketches_df.first().sketch) < 70_000
        return sketches.roll_up_fleet(daily_sketches_df).first().approx_vehicles

    assert (
        estimate_fleet_size(100_000, 1)
        == estimate_fleet_size(250_000, 7)
        == pytest.approx(100_000, rel=0.05)
    )


def test_wait_quantiles_are_within_rank_error_bound(spark, sample_dir):
    query = f"""WITH {PLACED_SQL} SELECT cluster_id, list(wait ORDER BY wait) FROM (
        SELECT pulled_at, cluster_id, naptan_id, min(time_to_station) AS wait
        FROM placed WHERE time_to_station >= 0 GROUP BY ALL) GROUP BY cluster_id"""
    waits_by_cluster = dict(run_sql(query, sample_dir)[1])
    rows = collect_rows(approx_wait_quantiles(spark, sample_dir))
    assert {row[:2] for row in rows} == {
        (cluster, len(sorted_waits))
        for cluster, sorted_waits in waits_by_cluster.items()
    }
    for cluster, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank, max_rank = bisect_left(
                waits_by_cluster[cluster], estimate
            ) + 1, bisect_right(waits_by_cluster[cluster], estimate)
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1
                for rank in range(min_rank, max_rank + 1)
            )


def test_density_estimates_of_large_groups_stay_within_two_percent(spark):
    clustered_stops_df = create_df(
        spark,
        [(str(num_digits), num_digits) for num_digits in range(1, 7)],
        "naptan_id STRING, cluster_id BIGINT",
    )
    arrivals_df = spark.range(10**6).selectExpr(
        "TIMESTAMP_NTZ '2025-10-23' AS pulled_at",
        "string(id) AS vehicle_id",
        "string(length(string(id))) AS naptan_id",
        "5 AS time_to_station",
    )
    rows = collect_rows(
        sketches.estimate_density(arrivals_df, clustered_stops_df),
        "predictions",
        "approx_buses",
    )
    assert len(rows) == 6 and all(
        estimate == pytest.approx(exact, rel=0.02) for exact, estimate in rows
    )
