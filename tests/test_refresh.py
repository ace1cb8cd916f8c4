"""Tests that the refresh loop reuses cached state across cycles without affecting its results."""

from collections import Counter

import pytest

from stopwise.jobs import refresh
from stopwise.jobs import results_sql as job_sql
from stopwise.operators import nearest
from stopwise.sources.fixed_place import LatestSnapshotFolder
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_feed_response_row,
    plan_of,
    collect_rows,
    run_sql,
)


def spy_on_calls(monkeypatch, target, name: str, on_call=lambda *args: None) -> list:
    """Patch a function to run ``on_call(*args)`` before each call, and return the list that collects its results."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(on_call(*args)) or original(*args)
    )
    return calls


@pytest.fixture
def town(tables):
    """Stop tables where unclustered ``X`` and ``Y`` are close together, but ``X`` is nearer to ``A`` and ``Y`` to ``B``."""
    tables.add(
        "clustered_stops",
        [
            ("A", None, 51.0, 0.0, 1),
            ("B", None, 52.0, 0.0, 2),
            ("C", None, 53.0, 0.0, 3),
        ],
    )
    stop_latitudes = {"A": 51.0, "X": 51.45, "Y": 51.55, "unserved": 52.9}
    tables.add(
        "stops",
        [
            (stop, None, latitude, 0.0, timestamp_at(0))
            for stop, latitude in stop_latitudes.items()
        ],
    )
    return tables


def add_pulls(tables, *pulls) -> None:
    """Add one feed response per pull, a minute apart, with an arrival prediction for each of its stops."""
    responses = [
        make_feed_response_row(i, 60 * i, *((f"V{stop}", stop, 5) for stop in stops))
        for i, stops in enumerate(pulls)
    ]
    tables.add("feed_responses", responses)


def test_stop_tables_are_not_rescanned_or_reindexed_per_pull(spark, town, monkeypatch):
    monkeypatch.setattr(nearest, "MAX_CHILDREN", 2)
    plans = spy_on_calls(monkeypatch, type(spark.range(0)), "checkpoint", plan_of)
    add_pulls(town, "AX", "AY", "BX")
    refresh.refresh_cycle_job(spark, town.path).collect()
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("ReadSchema: struct<naptan_id")
    ]
    scan_counts = Counter(
        "clustered_stops" if "cluster" in scan else "stops" for scan in scans
    )
    assert scan_counts == {"clustered_stops": 2, "stops": 1}
    assert sum("min_by" in plan for plan in plans) == 1


def test_unclustered_stop_is_assigned_once_when_first_seen_and_not_used_as_neighbour(
    spark, town, monkeypatch
):
    lookups = spy_on_calls(
        monkeypatch,
        nearest.ClusterIndex,
        "nearest",
        lambda _, points_df: collect_rows(points_df, "naptan_id"),
    )
    add_pulls(town, "AX", "XY", "X")
    maps_df = refresh.refresh_cycle_job(spark, town.path).select(
        "cycle_no", "cluster_id", "buses_approaching"
    )
    assert_same_rows(maps_df, [(1, 1, 2), (2, 1, 1), (2, 2, 1), (3, 1, 1)])
    assert lookups == [[("X",)], [("Y",)], []]


def test_empty_and_late_cycles_reuse_previous_map_without_recomputing(
    spark, town, monkeypatch
):
    current_map_calls = spy_on_calls(monkeypatch, refresh, "current_map")
    add_pulls(town, "", "A", "")
    town.add(
        "feed_responses",
        [
            (
                9,
                timestamp_at(30),
                timestamp_at(600),
                *make_feed_response_row(9, 30, ("late", "B", 5))[3:],
            )
        ],
    )
    maps_df = refresh.refresh_cycle_job(spark, town.path).select(
        "cycle_no", "outcome", "cluster_id"
    )
    assert_same_rows(
        maps_df,
        [(1, "empty", None), (2, "published", 1), (3, "empty", 1), (4, "late", 1)],
    )
    assert len(current_map_calls) == 2


def test_stop_added_mid_run_is_picked_up_in_next_cycle(spark, town, monkeypatch):
    spy_on_calls(
        monkeypatch,
        LatestSnapshotFolder,
        "promote",
        lambda *_: town.add("stops", [("N", None, 53.1, 0.0, timestamp_at(0))]),
    )
    add_pulls(town, "N", "N")
    assert_same_rows(
        refresh.refresh_cycle_job(spark, town.path).select("cycle_no", "cluster_id"),
        [(1, None), (2, 3)],
    )


def test_duplicate_and_incomplete_stops_are_handled_consistently_across_cycles(
    spark, town, as_if_large
):
    town.add(
        "clustered_stops",
        [
            ("A", None, 51.0, 0.0, 1),
            ("X", None, 51.0, 0.0, None),
            (None, None, 50.0, 0.0, 4),
        ],
    )
    stop_latitudes = [
        ("X", 51.45),
        ("X", 50.1),
        ("X", None),
        ("Z", 91.0),
        ("null", 51.0),
        (None, 51.0),
        ("", 51.1),
    ]
    town.add(
        "stops",
        [
            (stop, None, latitude, 0.0, timestamp_at(0))
            for stop, latitude in stop_latitudes
        ],
    )
    stops = ["A", "X", "X", "Z", "null", None, ""]
    add_pulls(town, stops, ["Y"], stops)
    assert_same_rows(
        refresh.refresh_cycle_job(spark, town.path),
        run_sql(job_sql.REFRESH_CYCLE_JOB, town.path)[1],
    )
