"""Test that the stop call log is independent of partitioning and that non-skewed rows are shuffled only once."""

import re
from random import Random

import pytest

from stopwise.jobs import results_sql as job_sql
from stopwise.operators import sizing
from stopwise.operators.calls import stop_calls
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

TASK_ROWS = 100


@pytest.fixture
def checked_plan(spark, tables, as_if_large, monkeypatch):
    """Return a function that runs ``stop_calls`` in small tasks, checks it against the SQL and returns the plan."""

    def run(task_rows: int = TASK_ROWS) -> str:
        monkeypatch.setattr(sizing, "TASK_ROWS", task_rows)
        calls_df = stop_calls(Tables(spark, tables.path)["arrivals"])
        plan = plan_of(calls_df)
        assert_same_rows(calls_df, run_sql(job_sql.STOP_CALL_LOG_JOB, tables.path)[1])
        return plan

    return run


def generate_arrival_reports(vehicle_id: str, stop_id: str, count: int) -> list[tuple]:
    """Generate reports over many hours, with timestamp ties and ETA shifts near the gap threshold between calls."""
    random = Random(f"{vehicle_id} {stop_id}")
    offset_seconds = 0
    time_to_station = 0
    rows = []
    for _ in range(count):
        step = random.choice([0, 0.5, 60, 60, 600, 600, 3600])
        offset_seconds = offset_seconds + step
        time_to_station = (
            time_to_station - int(step) + random.choice([-121, -120, 0, 0, 120, 121])
        )
        rows.append(
            make_arrival_row(
                offset_seconds,
                vehicle_id,
                stop_id,
                time_to_station,
                random.choice(["1", "2", "", None]),
            )
        )
        time_to_station = time_to_station if abs(time_to_station) <= 1800 else 1700
    return rows


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"\) Exchange\nInput .*\nArguments: .*, (\d+)\), ", plan
        )
    ]


@pytest.mark.parametrize(("vehicles", "stops"), [(30, 2), (1, 60)])
def test_feed_is_shuffled_and_sorted_once_with_size_based_partition_count(
    tables, checked_plan, vehicles, stops
):
    visit_keys = [
        (f"V{vehicle}", f"S{stop}")
        for vehicle in range(vehicles)
        for stop in range(stops)
    ]
    tables.add(
        "arrivals",
        [
            make_arrival_row(300 * pull, *key, -300 * pull % 1500)
            for key in visit_keys
            for pull in range(20)
        ],
    )
    plan = checked_plan()
    assert (
        get_shuffle_partition_counts(plan) == [len(visit_keys) * 20 // TASK_ROWS]
        and plan.count(") Sort\n") == 1
    )


def test_skewed_visits_are_partitioned_separately_and_merged_across_hours(
    tables, checked_plan, monkeypatch
):
    partitioned_dfs = []
    original_gather = sizing.SkewAwarePartitioner.gather
    monkeypatch.setattr(
        sizing.SkewAwarePartitioner,
        "gather",
        lambda *args: partitioned_dfs.append(original_gather(*args))
        or partitioned_dfs[-1],
    )
    tables.add(
        "arrivals",
        generate_arrival_reports("shuttle", "HUB", 600)
        + generate_arrival_reports("shuttle", "A", 80)
        + generate_arrival_reports("V", "HUB", 80),
    )
    tables.add(
        "arrivals",
        [make_arrival_row(60 * minute, "parked", "HUB", 0) for minute in range(200)],
    )
    tables.add(
        "arrivals",
        [
            (timestamp_at(60 * pull), "silent", "HUB", None, timestamp_at(0), 5, None)
            for pull in range(200)
        ],
    )
    checked_plan()
    assert set(collect_rows(partitioned_dfs[0], "vehicle_id", "naptan_id")) == {
        ("shuttle", "A"),
        ("V", "HUB"),
    }


@pytest.mark.parametrize("task_rows", [10, 500_000])
def test_edge_case_rows_match_sql_regardless_of_task_size(
    tables, checked_plan, task_rows
):
    populate_tables(tables, make_edge_case_rows())
    visit_keys = [
        (vehicle_id, stop_id)
        for vehicle_id in ("V", "v", "", None)
        for stop_id in ("A", "A ", "", "null", None)
    ]
    tables.add(
        "arrivals",
        [
            row
            for vehicle_id, stop_id in visit_keys
            for row in generate_arrival_reports(vehicle_id, stop_id, 12)
        ]
        * 2,
    )
    tables.add(
        "arrivals",
        [
            (timestamp_at(0), "V", "A", "1", None, 5, None),
            make_arrival_row(0, "V", "A", None),
        ],
    )
    checked_plan(task_rows)
