"""Tests for the number of rows that queries actually shuffle when no input is small enough to broadcast."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest

from stopwise.operators import dbscan_blocks, sizing
from stopwise.operators.density import compute_feed_traffic
from stopwise.operators.enrich import get_stored_stops
from stopwise.plans import clustering_sql, density_sql
from stopwise.registry import entry_points
from stopwise.sources.tables import Tables
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    positions_to_stops,
    collect_rows,
    run_sql,
    generate_positions,
)


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int
    tasks: int


def iter_shuffles(plan) -> Iterator[Shuffle]:
    """Yield the shuffles in an executed plan. A reused exchange is counted once."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(set(plan.schema().fieldNames()), row_count, plan.numPartitions())
    if node_type == "AdaptiveSparkPlanExec":
        yield from iter_shuffles(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        yield from iter_shuffles(plan.plan())
    for child_index in range(plan.children().size()):
        yield from iter_shuffles(plan.children().apply(child_index))


@pytest.fixture
def run(spark, tables, as_if_large, monkeypatch):
    """Provide a function that runs a query by name and returns its result and all its shuffles.

    Shuffles from checkpointed or written intermediate results are included.
    """
    shuffles, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        shuffles.extend(iter_shuffles(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record)
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: original_write(checkpoint_and_record(df))),
    )
    return lambda name: (
        checkpoint_and_record(entry_points()[name](spark, tables.path)),
        shuffles,
    )


@pytest.mark.parametrize("through_hub", [10, 100])
def test_stop_neighbours_are_sorted_in_tasks_of_bounded_size(
    run, tables, monkeypatch, through_hub
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    routes = [
        [
            f"A{line}",
            "HUB" if line < through_hub else f"B{line}",
            f"C{line}",
            f"D{line}",
        ]
        for line in range(100)
    ]
    arrivals = [
        (f"V{line}", stop, 60 * step)
        for line, route in enumerate(routes)
        for step, stop in enumerate(route)
    ]
    tables.add("arrivals", [make_arrival_row(0, *arrival) for arrival in arrivals])
    tables.add(
        "stops",
        [
            (stop, None, 51.5, -0.1, timestamp_at(0))
            for _, stop, _ in arrivals
            if stop != "A0"
        ],
    )
    result_df, shuffles = run("stop_position_check_job")
    assert (
        max(
            shuffle.rows / shuffle.tasks
            for shuffle in shuffles
            if {"naptan_id", "theirs"} <= shuffle.columns
        )
        <= 50
    )
    verdicts = collect_rows(
        result_df.where("naptan_id IN ('A0', 'HUB')"),
        "naptan_id",
        "neighbours",
        "verdict",
    )
    assert sorted(verdicts) == [
        ("A0", 1, "unplaced"),
        ("HUB", 2 * through_hub - 1, "plausible"),
    ]


def add_lines(tables) -> int:
    """Add ten lines that share a hub stop and return the number of predictions."""
    routes = [["HUB", *(f"S{line}-{step}" for step in range(9))] for line in range(10)]
    stop_visits = [
        (bus, step, stop)
        for bus in range(50)
        for step, stop in enumerate(routes[bus % 10])
    ]
    snapshot = [
        (f"V{bus}", stop, 90 * step, f"L{bus % 10}") for bus, step, stop in stop_visits
    ]
    arrival_rows = [
        make_arrival_row(60 * pull, *arrival)
        for pull in range(8)
        for arrival in snapshot
    ]
    tables.add("arrivals", arrival_rows)
    indexed_stops = enumerate(sorted(set(sum(routes, []))))
    tables.add(
        "clustered_stops",
        [(stop, None, 51.5 + i / 500, -0.1, i // 7) for i, stop in indexed_stops],
    )
    return len(arrival_rows)


def test_density_history_shuffles_feed_once(run, tables):
    prediction_count = add_lines(tables)
    result_df, shuffles = run("density_history")
    assert sum(shuffle.rows for shuffle in shuffles) < 1.5 * prediction_count
    assert_same_rows(result_df, run_sql(density_sql.DENSITY_HISTORY, tables.path)[1])


def test_similar_stop_ids_do_not_collide_in_feed_without_line_id(
    spark, tables, as_if_large
):
    stop_ids = [
        "A1",
        "a1",
        "0A1",
        "A1 ",
        "A1\n",
        "-A1",
        "",
        "0",
        "Z" * 12,
        "Z" * 13,
        "Z" * 14,
        None,
    ]
    tables.add("arrivals", [make_arrival_row(0, "V", stop, 5) for stop in stop_ids])
    tables.add(
        "clustered_stops",
        [(stop, None, 1.0 * i, 0.0, i) for i, stop in enumerate(stop_ids)],
    )
    tables.add(
        "arrivals",
        [make_arrival_row(0, f"W{i}", stop, 5) for i, stop in enumerate(stop_ids)],
    )
    source_tables = Tables(spark, tables.path)
    traffic_df = compute_feed_traffic(
        source_tables["arrivals"].drop("line_id"),
        get_stored_stops(source_tables["clustered_stops"]),
    )
    assert_same_rows(
        traffic_df,
        [(timestamp_at(0), i, 2, 1.0 * i, 0.0) for i in range(len(stop_ids) - 1)],
    )


def test_markers_count_bus_once_when_its_rows_span_multiple_tasks(
    run, tables, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    prediction_count = add_lines(tables)
    edge_case_arrivals = [
        (bus, "HUB", eta, line)
        for bus in ("V1", None)
        for eta in (5, None)
        for line in ("L2", "X", None)
    ]
    tables.add(
        "arrivals", [make_arrival_row(0, *arrival) for arrival in edge_case_arrivals]
    )
    result_df, shuffles = run("density_markers")
    assert sum(shuffle.rows >= prediction_count for shuffle in shuffles) == 1
    assert_same_rows(result_df, run_sql(density_sql.DENSITY_MARKERS, tables.path)[1])


def add_districts(tables) -> int:
    """Add thirty clusters with eight lines each and return the expected number of markers."""
    stops = [
        (cluster_id, step, f"S{cluster_id}-{step}")
        for cluster_id in range(30)
        for step in range(5)
    ]
    tables.add(
        "clustered_stops",
        [
            (stop, None, 51 + cluster_id / 50, step / 1000, cluster_id)
            for cluster_id, step, stop in stops
        ],
    )
    stop_visits = [
        (f"{cluster_id}-{line}", stop, 200 * step)
        for cluster_id, step, stop in stops
        for line in range(8)
    ]
    snapshot = [(f"V{line}", stop, eta, f"L{line}") for line, stop, eta in stop_visits]
    tables.add(
        "arrivals",
        [
            make_arrival_row(60 * pull, *arrival)
            for pull in range(4)
            for arrival in snapshot
        ],
    )
    return 30 * 4


def get_partial_sum_shuffles(shuffles) -> list[Shuffle]:
    """Return the shuffles of per-cluster partial sums, skipping the first, which only estimates cluster sizes."""
    cluster_shuffles = (
        shuffle
        for shuffle in shuffles
        if {"pulled_at", "cluster_id"} <= shuffle.columns
    )
    return [
        shuffle
        for shuffle in cluster_shuffles
        if shuffle.columns & {"sum", "latitude_sum"}
    ][1:]


def test_cluster_lines_are_colocated_and_partial_sums_are_shuffled_once(
    run, tables, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 400)
    marker_count = add_districts(tables)
    result_df, shuffles = run("density_markers")
    (partial_sum_shuffle,) = get_partial_sum_shuffles(shuffles)
    assert partial_sum_shuffle.rows < 1.5 * marker_count
    assert_same_rows(result_df, run_sql(density_sql.DENSITY_MARKERS, tables.path)[1])


def test_markers_handle_unassigned_lines_and_snapshot_exceeding_task_size(
    run, tables, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 400)
    monkeypatch.setattr("stopwise.operators.line_tasks.MAX_PLACED_LINES", 100)
    add_districts(tables)
    tables.add(
        "clustered_stops", [("LOST", None, None, None, 3), ("FAR", None, 5e6, 0.0, 4)]
    )
    stops = ["LOST", "FAR", "GONE", None, "S3-0", "S3-1"]
    arrivals = [
        (f"W{bus % 500}", stops[bus % 6], 5, f"X{bus % 9}") for bus in range(1200)
    ]
    tables.add("arrivals", [make_arrival_row(0, *arrival) for arrival in arrivals])
    result_df, shuffles = run("density_markers")
    assert len(get_partial_sum_shuffles(shuffles)) == 2
    assert_same_rows(result_df, run_sql(density_sql.DENSITY_MARKERS, tables.path)[1])


def add_towns(tables) -> int:
    """Add three towns of randomly scattered stops and return the number of stops."""
    stops = positions_to_stops(
        [
            point
            for town in range(3)
            for point in generate_positions(town, 400, 51.5 + town / 10, spread=0.02)
        ]
    )
    tables.add(
        "stops", [(stop, stop, *position, timestamp_at(0)) for stop, *position in stops]
    )
    return len(stops)


def test_dbscan_shuffles_bounded_number_of_narrow_rows(run, tables):
    stop_count = add_towns(tables)
    result_df, shuffles = run("dbscan_stops")
    assert not any({"latitude", "x"} <= shuffle.columns for shuffle in shuffles)
    assert sum(shuffle.rows for shuffle in shuffles) < 9 * stop_count
    assert_same_rows(result_df, run_sql(clustering_sql.DBSCAN_STOPS, tables.path)[1])


def test_radius_sweep_shares_one_block_shuffle_across_all_radii(run, tables):
    stop_count = add_towns(tables)
    result_df, shuffles = run("dbscan_radius_sweep")
    (block_shuffle,) = (
        shuffle for shuffle in shuffles if {"latitude", "block_x"} <= shuffle.columns
    )
    assert block_shuffle.rows < 2 * stop_count
    assert_same_rows(
        result_df, run_sql(clustering_sql.DBSCAN_RADIUS_SWEEP, tables.path)[1]
    )


def test_radius_sweep_falls_back_to_cells_only_for_oversized_blocks(
    run, tables, monkeypatch
):
    monkeypatch.setattr(dbscan_blocks, "MAX_BLOCK_PAIRS", 50_000)
    add_towns(tables)
    dense_positions = generate_positions(9, 450, 40.0, spread=5e-5)
    tables.add(
        "stops",
        [(None, None, *position, timestamp_at(0)) for position in dense_positions],
    )
    result_df, shuffles = run("dbscan_radius_sweep")
    assert max(
        shuffle.rows for shuffle in shuffles if {"cell", "weight"} <= shuffle.columns
    ) == 4 * len(dense_positions)
    assert_same_rows(
        result_df, run_sql(clustering_sql.DBSCAN_RADIUS_SWEEP, tables.path)[1]
    )
