"""Simulate a large feed by lowering size thresholds: partition counts must scale with rows without changing results."""

import re

import pytest

from stopwise.jobs import results_sql as job_sql
from stopwise.operators import enrich, sizing
from stopwise.plans import clustering_sql, density_sql, feed_sql, network_sql
from stopwise.registry import entry_points
from stopwise.streaming import results_sql as stream_sql
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    positions_to_stops,
    plan_of,
    collect_rows,
    run_sql,
    generate_positions,
)

PULLS, VEHICLES, CALLS = 4, 60, 5
TASK_ROWS = 100
FEED_PARTITIONS = PULLS * VEHICLES * CALLS // TASK_ROWS


@pytest.fixture
def run(spark, tables, as_if_large, monkeypatch):
    """Provide a query runner over lines sharing a hub stop; it returns the result and each shuffle's (columns, partition count)."""
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS, raising=False)
    monkeypatch.setattr(sizing, "JOIN_PIECE_ROWS", TASK_ROWS)
    routes = [
        [f"A{line}", f"B{line}", "HUB", f"C{line}", f"D{line}"] for line in range(4)
    ]
    stop_calls = [
        (bus, stop_index, stop)
        for bus in range(VEHICLES)
        for stop_index, stop in enumerate(routes[bus % 4])
    ]
    for pull in range(PULLS):
        predictions = [
            (f"V{bus}", stop, stop_index * (90 + bus % 7 + pull), f"L{bus % 4}")
            for bus, stop_index, stop in stop_calls
        ]
        tables.add(
            "arrivals",
            [make_arrival_row(60 * pull, *prediction) for prediction in predictions],
        )
    stops = [
        (stop, stop, 51.5 + i / 500, -0.1)
        for i, stop in enumerate(sorted(set(sum(routes, []))))
    ]
    tables.add("stops", [(*stop, timestamp_at(0)) for stop in stops[1:]])
    tables.add("clustered_stops", [(*stop, i // 3) for i, stop in enumerate(stops[2:])])

    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(plan_of(df)) or original_write(df)),
    )

    def run_query(name):
        result_df = entry_points()[name](spark, tables.path)
        exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*, (\d+)\), "
        matches = re.findall(exchange_pattern, "".join([*plans, plan_of(result_df)]))
        return result_df, [
            (set(re.findall(r"(\w+)#", columns)), int(num_partitions))
            for columns, num_partitions in matches
        ]

    return run_query


def get_partition_counts_with_columns(shuffles, *columns) -> list[int]:
    """Return the partition count of each shuffle whose input includes all the given columns."""
    return [
        num_partitions
        for input_columns, num_partitions in shuffles
        if input_columns.issuperset(columns)
    ]


def test_segment_run_times_partitions_scale_with_feed_size(run, tables):
    result_df, shuffles = run("segment_run_times")
    assert set(
        get_partition_counts_with_columns(shuffles, "time_to_station")
        + get_partition_counts_with_columns(shuffles, "seconds")
    ) == {FEED_PARTITIONS}
    assert_same_rows(result_df, run_sql(network_sql.SEGMENT_RUN_TIMES, tables.path)[1])


def test_arrival_history_shuffles_once_and_limits_file_count(run, tables, monkeypatch):
    monkeypatch.setattr(enrich, "FILE_ROWS", VEHICLES * CALLS // 3, raising=False)
    result_df, shuffles = run("enrich_arrival_history")
    assert (
        len(get_partition_counts_with_columns(shuffles, "feed_ts")) == 1
        and len(result_df.inputFiles()) <= 3 * PULLS
    )
    assert_same_rows(result_df, run_sql(job_sql.ENRICH_ARRIVAL_HISTORY, tables.path)[1])


def test_route_reconstruction_bounds_partition_size(run):
    result_df, shuffles = run("line_route_reconstruction")
    assert set(get_partition_counts_with_columns(shuffles, "time_to_station")) == {
        FEED_PARTITIONS
    }
    stops = collect_rows(result_df.where("line_id = 'L1'"), "stop_no", "naptan_id")
    assert sorted(stops) == list(enumerate(["A1", "B1", "HUB", "C1", "D1"], start=1))


def test_ride_time_aggregation_bounds_partition_size(run, tables):
    result_df, shuffles = run("ride_time_to_interchange")
    assert set(
        get_partition_counts_with_columns(shuffles, "time_to_station")
        + get_partition_counts_with_columns(shuffles, "seconds")
    ) == {FEED_PARTITIONS}
    hub_segments_query = f"SELECT from_stop, median_seconds FROM ({network_sql.SEGMENT_RUN_TIMES}) WHERE to_stop = 'HUB'"
    ride_times_df = result_df.where("naptan_id LIKE 'B%'").select(
        "naptan_id", "ride_seconds"
    )
    assert_same_rows(ride_times_df, run_sql(hub_segments_query, tables.path)[1])


def test_stop_position_check_bounds_partition_size(run):
    result_df, shuffles = run("stop_position_check_job")
    assert set(get_partition_counts_with_columns(shuffles, "time_to_station")) == {
        FEED_PARTITIONS
    }
    checked_stops = collect_rows(
        result_df.where("naptan_id IN ('A0', 'HUB')"),
        "naptan_id",
        "neighbours",
        "verdict",
    )
    assert sorted(checked_stops) == [("A0", 1, "unplaced"), ("HUB", 8, "plausible")]


def test_matched_predictions_are_filtered_out_before_shuffle(run, tables, monkeypatch):
    join_input_counts = []
    original_join = sizing.salted_join
    monkeypatch.setattr(
        sizing,
        "salted_join",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    expected = run_sql(feed_sql.UNMATCHED_ARRIVALS, tables.path)[1]
    assert_same_rows(run("unmatched_arrivals")[0], expected)
    assert max(join_input_counts) == len(expected) == 2 * PULLS * VEHICLES // 4


@pytest.mark.parametrize("copies", [2, 3 * TASK_ROWS])
def test_deduplication_shuffles_once_and_aggregates_hot_keys_separately(
    run, tables, copies
):
    tables.add(
        "arrivals",
        [
            (timestamp_at(second), None, None, None, None, None, None)
            for second in range(copies)
        ],
    )
    result_df, shuffles = run("dedupe_predictions_stream")
    main_partition_count, *hot_key_partition_counts = get_partition_counts_with_columns(
        shuffles, "feed_ts", "copies"
    ) + get_partition_counts_with_columns(shuffles, "feed_ts", "min")
    assert main_partition_count > FEED_PARTITIONS and len(hot_key_partition_counts) == (
        copies > TASK_ROWS
    )
    assert_same_rows(
        result_df, run_sql(stream_sql.DEDUPE_PREDICTIONS_STREAM, tables.path)[1]
    )


@pytest.mark.parametrize(
    "name", ["busiest_clusters", "density_history", "density_markers"]
)
def test_density_queries_prune_columns_before_shuffle_and_bound_partition_size(
    run, tables, name
):
    tables.add(
        "arrivals",
        [
            make_arrival_row(0, bus, "HUB", eta_seconds)
            for bus in (None, "V1", "W")
            for eta_seconds in (None, 5, 99_999)
        ],
    )
    result_df, shuffles = run(name)
    assert not get_partition_counts_with_columns(shuffles, "time_to_station")
    assert (
        len(get_partition_counts_with_columns(shuffles, "bus")) == 2
        and min(get_partition_counts_with_columns(shuffles, "bus")) >= FEED_PARTITIONS
    )
    assert_same_rows(
        result_df, run_sql(getattr(density_sql, name.upper()), tables.path)[1]
    )


def test_map_tile_aggregation_bounds_partition_size(run, tables):
    result_df, shuffles = run("density_map_tiles")
    (num_partitions,) = get_partition_counts_with_columns(shuffles, "member")
    assert num_partitions > 5 * FEED_PARTITIONS
    assert_same_rows(result_df, run_sql(density_sql.DENSITY_MAP_TILES, tables.path)[1])


def assert_points_are_not_shuffled_per_cube(shuffles) -> None:
    assert get_partition_counts_with_columns(
        shuffles, "latitude", "block_x"
    ) and not get_partition_counts_with_columns(shuffles, "latitude", "cube_x")


def test_clustering_study_shuffles_points_by_grid_block(run, tables):
    result_df, shuffles = run("clustering_study_job")
    assert_points_are_not_shuffled_per_cube(shuffles)
    counts_query = f"SELECT count(*), count(DISTINCT cluster_id) FROM ({clustering_sql.DBSCAN_STOPS})"
    assert_same_rows(
        result_df.select("points", "dbscan_labels"),
        run_sql(counts_query, tables.path)[1],
    )


def test_crowding_alerts_join_only_approaching_buses_and_bound_partition_size(
    run, tables
):
    tables.add(
        "arrivals",
        [
            make_arrival_row(60 * PULLS, f"V{bus}", "HUB", 601)
            for bus in range(3 * TASK_ROWS)
        ],
    )
    result_df, shuffles = run("crowding_alerts_stream")
    assert get_partition_counts_with_columns(shuffles, "vehicle_id", "naptan_id") == [
        FEED_PARTITIONS
    ]
    assert_same_rows(
        result_df, run_sql(stream_sql.CROWDING_ALERTS_STREAM, tables.path)[1]
    )


def test_duplicate_detection_bounds_partition_size(run, tables):
    tables.add(
        "arrivals",
        [make_arrival_row(0, None, None, None)] * 2 * TASK_ROWS
        + [make_arrival_row(60, "V", "A0", 1)] * TASK_ROWS,
    )
    result_df, shuffles = run("snapshot_quality_report")
    assert (
        max(get_partition_counts_with_columns(shuffles, "station_name"))
        == FEED_PARTITIONS + 3
    )
    assert_same_rows(
        result_df, run_sql(feed_sql.SNAPSHOT_QUALITY_REPORT, tables.path)[1]
    )


@pytest.mark.parametrize("name", ["dbscan_stops", "dbscan_radius_sweep"])
def test_dbscan_finds_clusters_across_grid_blocks(run, tables, name):
    tables.add(
        "stops",
        [
            (stop, stop, *position, timestamp_at(0))
            for stop, *position in positions_to_stops(
                generate_positions(21, 400, spread=0.02)
            )
        ],
    )
    result_df, shuffles = run(name)
    assert_points_are_not_shuffled_per_cube(shuffles)
    assert_same_rows(
        result_df, run_sql(getattr(clustering_sql, name.upper()), tables.path)[1]
    )
