"""Test enrichment and density on a network small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException

from stopwise.operators import density, enrich
from stopwise.plans import density as queries
from stopwise.plans import density_sql
from stopwise.plans.feed import station_arrivals
from stopwise.sources.tables import Tables
from tests.odd_tables import populate_tables, make_edge_case_rows
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    plan_of,
    collect_rows,
    run_sql,
)

CLUSTERED_STOPS = [
    ("A", 51.50, -0.1, 1),
    ("B", 51.52, -0.1, 1),
    ("C", 51.6, 0.0, 2),
    ("D", 51.4, -0.3, 3),
]
CLUSTERED_STOPS += [("E", 51.45, 0.1, 4)]
PREDICTIONS = [
    ("v1", "A", 60),
    ("v1", "B", 300),
    ("v2", "A", 600),
    ("v3", "A", 0),
    ("v4", "B", 601),
    ("v1", "C", 500),
]
PREDICTIONS += [
    ("v5", "N", 120),
    ("v6", "D", 30),
    ("v7", "E", 900),
    ("v8", "X", 10),
    ("v9", "null", 10),
]
EXPECTED_MAP_ROWS = [
    (1, 3, 51.508, -0.1, 1.0, [255, 0, 0, 180]),
    (2, 2, 51.595, 0.0, 0.5, [128, 128, 128, 180]),
    (3, 1, 51.4, -0.3, 0.0, [0, 0, 255, 180]),
]


@pytest.fixture
def network(spark, tables) -> Tables:
    tables.add(
        "clustered_stops",
        [(stop_id, None, *fields) for stop_id, *fields in CLUSTERED_STOPS],
    )
    tables.add(
        "stops",
        [
            ("N", None, 51.59, 0.0, timestamp_at(0)),
            ("null", None, 51.5, -0.1, timestamp_at(0)),
        ],
    )
    tables.add(
        "arrivals", [make_arrival_row(0, *prediction) for prediction in PREDICTIONS]
    )
    tables.add("snapshot_runs", [(1, timestamp_at(0), "published", timestamp_at(20))])
    return Tables(spark, tables.path)


def build_enriched_arrivals(network: Tables):
    return enrich.enrich_arrivals(
        network["arrivals"], network["clustered_stops"], network["stops"]
    )


def test_unclustered_stop_keeps_position_and_is_assigned_nearest_cluster(network):
    enriched_df = build_enriched_arrivals(network)
    assert enriched_df.count() == 9 and enrich.unlabelled(enriched_df).isEmpty()
    assert collect_rows(
        enrich.select_compact_columns(enriched_df).where("naptan_id = 'N'")
    ) == [("v5", "N", 120, 51.59, 0.0, 2, timestamp_at(3600))]
    assert_same_rows(density.compute_bus_density(enriched_df, by=()), EXPECTED_MAP_ROWS)


def test_stop_filters_split_arrivals_into_matched_and_unmatched(network):
    arrivals_df = network["arrivals"]
    duplicated_stops_df = network["stops"].union(network["stops"])
    assert_same_rows(
        enrich.filter_to_stops(arrivals_df, duplicated_stops_df).select("vehicle_id"),
        [("v5",), ("v9",)],
    )
    assert (
        enrich.exclude_stops(arrivals_df, duplicated_stops_df).count()
        == len(PREDICTIONS) - 2
    )


def test_enrichment_avoids_shuffle_and_prunes_unused_columns(network):
    plan = plan_of(build_enriched_arrivals(network))
    assert "hashpartitioning" not in plan and "station_name" not in plan


def test_filters_are_pushed_down_to_scan(spark, network):
    assert "EqualTo(station_name" in plan_of(station_arrivals(spark, network.folder))
    assert "LessThanOrEqual(time_to_station,600)" in plan_of(
        queries.density_map_tiles(spark, network.folder)
    )


def test_require_clusters_raises_on_null_cluster_id(spark):
    with pytest.raises(PySparkException, match="no cluster"):
        enrich.require_clusters(
            spark.range(2).selectExpr("nullif(id, 1) AS cluster_id")
        ).collect()


def test_dashboard_shows_published_snapshot_by_descending_density(
    spark, tables, network
):
    tables.add("arrivals", [make_arrival_row(60, "v1", "E", 5)])
    tables.add("snapshot_runs", [(2, timestamp_at(60), "staged", None)])
    rows = collect_rows(queries.density_dashboard_job(spark, tables.path))
    assert [row[0] for row in rows] == [1, 2, 3]
    assert_same_rows(
        rows, [(*map_row, "2025-10-23 08:00:00") for map_row in EXPECTED_MAP_ROWS]
    )


def test_horizon_is_configurable_within_slider_range(spark, network):
    extended_horizon_df = queries.density_dashboard_job(
        spark, network.folder, minutes=15
    )
    assert collect_rows(extended_horizon_df, "cluster_id", "buses_approaching") == [
        (1, 4),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    with pytest.raises(ValueError):
        queries.density_dashboard_job(spark, network.folder, minutes=21)


def test_cluster_with_only_null_vehicle_ids_has_zero_count(spark, tables, network):
    tables.add("arrivals", [make_arrival_row(60, None, "E", -5)])
    history_df = queries.density_history(spark, tables.path).where("cluster_id = 4")
    assert collect_rows(history_df, "buses_approaching", "density_norm") == [(0, 0.0)]


@pytest.mark.parametrize("name", ["density_history", "density_changes"])
def test_results_match_sql_when_stop_tables_are_too_large_to_broadcast(
    spark, tables, as_if_large, name
):
    populate_tables(tables, make_edge_case_rows(seed=2))
    expected = run_sql(getattr(density_sql, name.upper()), tables.path)[1]
    assert_same_rows(getattr(queries, name)(spark, tables.path), expected)
