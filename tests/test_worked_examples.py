"""Test queries on small edge-case inputs against hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from stopwise.registry import entry_points
from tests.support import (
    START_TIME,
    InputTables,
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    collect_rows,
)

# Stop B belongs to two clusters. Stop R is in the stops table, near A, but has no cluster assignment.
CLUSTERED_STOPS = [
    ("A", "Mill", 51.0, 0.0, 1),
    ("B", "Quay", 52.0, 1.0, 1),
    ("B", "Quay", 52.0, 1.0, 2),
    ("C", None, 53.0, 2.0, 3),
]
BASE_TABLES = {
    "clustered_stops": CLUSTERED_STOPS,
    "stops": [("R", "New", 51.1, 0.0, timestamp_at(0))] * 2,
}
# 30 minutes before DST ends, so local time is 01:30 both at this instant and one hour later.
DST_TRANSITION_SECONDS = (datetime(2025, 10, 26, 0, 30) - START_TIME).total_seconds()

BUSY_STOP_TABLES = BASE_TABLES | {
    "arrivals": [
        *(make_arrival_row(0, "V1", "A", eta) for eta in (-5, 600)),
        make_arrival_row(0, "V2", "A", 601),
        make_arrival_row(0, "", "B", 60, line=None),
        make_arrival_row(0, None, "C", 1200),
        make_arrival_row(0, "V3", "C", None),
    ]
}
ARRIVAL_LIST_TABLES = {
    "arrivals": [
        make_arrival_row(0, None, "A", 1),
        make_arrival_row(0, "a", None, 5),
        make_arrival_row(0, "Z", "null", None),
        *[make_arrival_row(0, "Z", "A", 9)] * 2,
        make_arrival_row(60, "a", "A", 2),
    ]
}
UNMATCHED_STOP_TABLES = BASE_TABLES | {
    "arrivals": [
        make_arrival_row(0, "V", stop, 5)
        for stop in ("A", "B", "R", "a", "a", "null", None)
    ]
}
TRIP_TABLES = {
    "arrivals": [
        *(
            make_arrival_row(0, "V1", stop, eta)
            for stop, eta in (("A", 0), ("B", 60), ("B", 60), ("null", 70), ("X", 1800))
        ),
        *(
            make_arrival_row(0, "V2", stop, eta, "2")
            for stop, eta in (("A", 10), ("B", 111), ("X", 121), ("Z", 1801))
        ),
        *(
            make_arrival_row(0, "V3", stop, eta, "3")
            for stop, eta in (("A", -1), ("X", 5), ("Y", 5))
        ),
    ]
}

EXAMPLES = {
    "cluster_table_staleness": (
        {
            "clustered_stops": [
                *CLUSTERED_STOPS,
                ("D", "Barn", 1.0, 1.0, 4),
                ("E", "Farm", 1.0, 1.0, None),
            ],
            "stops": [
                *[("A", "Other", 51.5, 0.0, timestamp_at(0))] * 2,
                ("B", "quay", 52.0, 1.0, timestamp_at(0)),
                ("C", None, 53.0, 2.0, timestamp_at(0)),
                *(
                    (stop, "Farm", 1.0, 1.0, timestamp_at(0))
                    for stop in ("E", "null", "naptanId", None)
                ),
            ],
        },
        [
            ("A", "moved", 2, 1),
            ("B", "renamed", 1, 2),
            ("D", "retired", 0, 1),
            ("E", "unclustered", 1, 0),
        ],
    ),
    "failed_lookups": (
        {
            "lookup_failures": [
                ("A", timestamp_at(5), 404),
                ("A", timestamp_at(5), 404),
                ("null", timestamp_at(1), None),
            ],
            "stop_responses": [
                (1, "A", timestamp_at(5), 500, None),
                (2, "A", timestamp_at(5), 200, "{}"),
                (3, "null", timestamp_at(2), 200, "cut"),
            ],
        },
        [
            ("A", 3, timestamp_at(5), 500, False),
            ("null", 1, timestamp_at(1), None, True),
        ],
    ),
    "lookup_batches": (
        {
            "arrivals": [
                make_arrival_row(0, "V", stop, 5)
                for stop in [*"ABCDEFGHIJKLMNOPQRSTUa", "a", "null", None]
            ],
            "stops": BASE_TABLES["stops"],
            "lookup_failures": [("A", timestamp_at(0), 404)],
        },
        [(0, 0, ",".join("BCDEFGHIJKLMNOPQSTUa"), 20), (1, 0, "A", 1)],
    ),
    "parse_stop_responses": (
        {
            "stop_responses": [
                (
                    1,
                    "A",
                    timestamp_at(0),
                    200,
                    '{"naptanId": "P", "children": [{"lat": 9}], "commonName": "M\\u00fchle", "lon": 2}',
                ),
                (2, "A", timestamp_at(1), 200, '{"lat": 1'),
                (3, "B", timestamp_at(2), 200, '{"lat": "tbc", "lon": -0.5}'),
                (4, "C", timestamp_at(3), 203, "{}"),
            ]
        },
        [
            (1, timestamp_at(0), "A", "Mühle", None, 2.0, False),
            (3, timestamp_at(2), "B", None, None, -0.5, True),
        ],
    ),
    "stop_change_history": (
        {
            "stops": [
                *(
                    ("A", name, latitude, 0.0, timestamp_at(0))
                    for name, latitude in (("Zed", None), (None, 1.0))
                ),
                *(
                    ("A", name, 1.0, 0.0, timestamp_at(added_at))
                    for name, added_at in ((None, 1), ("Mill", 2), (None, 3))
                ),
                ("null", "Mill", 1.0, 0.0, timestamp_at(0)),
            ]
        },
        [
            ("A", 1, None, 1.0, 0.0, timestamp_at(0), timestamp_at(2)),
            ("A", 2, "Mill", 1.0, 0.0, timestamp_at(2), timestamp_at(3)),
            ("A", 3, None, 1.0, 0.0, timestamp_at(3), None),
        ],
    ),
    "stop_coverage": (
        UNMATCHED_STOP_TABLES
        | {"clustered_stops": [*CLUSTERED_STOPS[1:3], ("U", None, 1.0, 1.0, None)]},
        [
            ("A", True, False, False, 1, timestamp_at(0)),
            ("B", True, False, True, 1, timestamp_at(0)),
            ("R", True, True, False, 1, timestamp_at(0)),
            ("U", False, False, False, 0, None),
            ("a", True, False, False, 2, timestamp_at(0)),
            ("null", True, False, False, 1, timestamp_at(0)),
        ],
    ),
    "dataset_sizes": (
        UNMATCHED_STOP_TABLES,
        [
            ("arrivals", 7, 5),
            ("stops", 2, 1),
            ("clustered_stops", 4, 3),
            ("backlog", 3, 3),
        ],
    ),
    # Three points share the same coordinates, with two more 200 m and 400 m to the north.
    "dbscan_radius_sweep": (
        {
            "stops": [
                (None, None, latitude, 0.0, timestamp_at(0))
                for latitude in (0.0, 0.0, 0.0, 0.0018, 0.0036, 9.0, None)
            ]
        },
        [
            (150, 0, 0, 0, 6, 0),
            (250, 1, 4, 1, 1, 4),
            (350, 1, 4, 1, 1, 4),
            (500, 1, 5, 0, 1, 5),
        ],
    ),
    "busiest_clusters": (
        {
            "clustered_stops": [
                (f"S{cluster_id}", None, float(cluster_id), 0.0, cluster_id)
                for cluster_id in range(8)
            ],
            "arrivals": [
                make_arrival_row(0, "V", f"S{cluster_id}", 60_000 + (cluster_id == 0))
                for cluster_id in range(8)
            ]
            + [make_arrival_row(0, "W", "S7", -1)],
        },
        [
            (timestamp_at(0), 1, 7, 2, 7.0, 0.0),
            *(
                (timestamp_at(0), cluster_id + 1, cluster_id, 1, float(cluster_id), 0.0)
                for cluster_id in range(1, 5)
            ),
        ],
    ),
    "cluster_flows": (
        BASE_TABLES
        | {
            "arrivals": [
                *(
                    make_arrival_row(0, "V", stop, eta)
                    for stop, eta in (("C", -1), ("B", 0), ("C", 1))
                ),
                *(
                    make_arrival_row(pulled_at, "V", stop, 5)
                    for pulled_at, stop in ((300, "C"), (601, "A"), (660, "C"))
                ),
                *(
                    make_arrival_row(pulled_at, "", stop, 5)
                    for pulled_at, stop in ((0, "C"), (60, "A"))
                ),
            ]
        },
        [(1, 3, 2, 1)],
    ),
    "density_all_horizons": (
        BUSY_STOP_TABLES,
        [
            (timestamp_at(0), minutes, 1, 2 if minutes <= 10 else 3, 1.0)
            for minutes in range(1, 21)
        ]
        + [(timestamp_at(0), minutes, 2, 1, 0.0) for minutes in range(1, 20)]
        + [(timestamp_at(0), 20, 2, 1, 1 / 3), (timestamp_at(0), 20, 3, 0, 0.0)],
    ),
    "density_by_line": (
        BUSY_STOP_TABLES
        | {
            "arrivals": [
                *BUSY_STOP_TABLES["arrivals"],
                make_arrival_row(0, "V1", "A", 600, "2"),
            ]
        },
        [
            (timestamp_at(0), 1, "1", 1, -5, 2),
            (timestamp_at(0), 1, "2", 1, 600, 2),
            (timestamp_at(0), 1, None, 1, 60, 2),
            (timestamp_at(0), 2, None, 1, 60, 1),
        ],
    ),
    "density_changes": (
        BUSY_STOP_TABLES
        | {
            "arrivals": [
                *BUSY_STOP_TABLES["arrivals"],
                make_arrival_row(9000, "V1", "A", 5),
                make_arrival_row(9000, "V2", "A", 600),
            ]
        },
        [
            (timestamp_at(9000), 1, timestamp_at(0), 2, 2, 1, 1),
            (timestamp_at(9000), 2, timestamp_at(0), 1, 0, 0, 1),
        ],
    ),
    "density_hourly_profile": (
        BASE_TABLES
        | {
            "arrivals": [
                make_arrival_row(DST_TRANSITION_SECONDS, "V", "A", 600),
                make_arrival_row(DST_TRANSITION_SECONDS + 3600, "V", "B", 5),
            ]
        },
        [
            (1, 1, 2, 1.0, 1, timestamp_at(DST_TRANSITION_SECONDS)),
            (2, 1, 2, 0.5, 1, timestamp_at(DST_TRANSITION_SECONDS + 3600)),
            (3, 1, 2, 0.0, 0, timestamp_at(DST_TRANSITION_SECONDS)),
        ],
    ),
    "density_markers": (
        BUSY_STOP_TABLES,
        [
            (
                timestamp_at(0),
                1,
                [0.25, 51.25],
                60,
                1000.0,
                "2",
                "2 buses approaching this area",
            ),
            (
                timestamp_at(0),
                2,
                [1.0, 52.0],
                30,
                20.0,
                "1",
                "1 buses approaching this area",
            ),
        ],
    ),
    "arrivals_by_vehicle": (
        ARRIVAL_LIST_TABLES,
        [
            (timestamp_at(0), 1, "Z", 1, 9, "A", "1"),
            (timestamp_at(0), 2, "Z", 2, 9, "A", "1"),
            (timestamp_at(0), 3, "Z", 3, None, "null", "1"),
            (timestamp_at(0), 4, "a", 1, 5, None, "1"),
            (timestamp_at(0), 5, None, None, 1, "A", "1"),
            (timestamp_at(60), 1, "a", 1, 2, "A", "1"),
        ],
    ),
    "arrivals_by_stop": (
        ARRIVAL_LIST_TABLES,
        [
            (timestamp_at(0), 1, "A", 1, 1, None, "1"),
            (timestamp_at(0), 2, "A", 2, 9, "Z", "1"),
            (timestamp_at(0), 3, "A", 3, 9, "Z", "1"),
            (timestamp_at(0), 4, "null", 1, None, "Z", "1"),
            (timestamp_at(0), 5, None, None, 5, "a", "1"),
            (timestamp_at(60), 1, "A", 1, 2, "a", "1"),
        ],
    ),
    "enrichment_audit": (
        UNMATCHED_STOP_TABLES,
        [(timestamp_at(0), 7, 2, 2, 1, 2, 1, 5)],
    ),
    "unmatched_arrivals": (
        UNMATCHED_STOP_TABLES,
        [
            (timestamp_at(0), "V", "R", "1", timestamp_at(0), 5, 51.1, 0.0, 1),
            (timestamp_at(0), "V", "a", "1", timestamp_at(0), 5, None, None, None),
        ]
        * 2,
    ),
    "snapshot_diff": (
        {
            "arrivals": [
                *(
                    make_arrival_row(0, "V", stop, 300)
                    for stop in ("A", "B", "C", "null")
                ),
                *(
                    make_arrival_row(60, "V", stop, eta)
                    for stop, eta in (
                        ("A", 299),
                        ("B", 180),
                        ("B", 240),
                        ("C", None),
                        ("D", -1),
                    )
                ),
            ]
        },
        [(timestamp_at(0), "V", stop, "added", None, 300) for stop in "ABC"]
        + [
            (timestamp_at(60), "V", "B", "shifted", 300, 180),
            (timestamp_at(60), "V", "C", "removed", 300, None),
        ]
        + [(timestamp_at(60), "V", "D", "added", None, -1)],
    ),
    "snapshot_quality_report": (
        {
            "arrivals": [
                *[(timestamp_at(0), "", "null", None, None, None, None)] * 2,
                *(
                    (
                        timestamp_at(70.5),
                        "V",
                        None,
                        "1",
                        timestamp_at(reported_at),
                        5,
                        None,
                    )
                    for reported_at in (10.5, 10)
                ),
            ],
            "snapshot_runs": [
                (1, timestamp_at(0), "failed", timestamp_at(1)),
                *(
                    (run_id, timestamp_at(0), "published", timestamp_at(run_id))
                    for run_id in (9, 4)
                ),
            ],
        },
        [
            (
                timestamp_at(0),
                timestamp_at(3600),
                None,
                2,
                1,
                2,
                2,
                2,
                0,
                timestamp_at(4),
            ),
            (timestamp_at(70.5), timestamp_at(3670), 70.5, 2, 0, 0, 2, 0, 1, None),
        ],
    ),
    "line_headways": (
        {
            "arrivals": [
                make_arrival_row(0, bus, "A", eta)
                for bus, eta in zip("UUVWXYZ", (0, 30, 0, 60, 121, -1, 1801))
            ]
        },
        [("1", "A", 3, 121 / 3, 0, 61, 2)],
    ),
    "prediction_accuracy": (
        {
            "arrivals": [
                make_arrival_row(pulled_at, "V", "A", eta)
                for pulled_at, eta in (
                    (-1, 1200),
                    (0, 1200),
                    (1680, 120),
                    (1740, 61),
                    (1800, 60),
                )
            ],
        },
        [(20, 1, 660.0, 660.0, 0), (2, 2, 59.5, 59.5, 2)],
    ),
    "segment_run_times": (
        TRIP_TABLES,
        [
            ("A", "B", 2, 2, 80.5, 60, 101),
            ("B", "X", 2, 2, 875.0, 10, 1740),
            ("X", "Y", 1, 1, 0.0, 0, 0),
        ],
    ),
    "ride_time_to_interchange": (
        TRIP_TABLES,
        [
            ("A", False, 955.5),
            ("B", False, 875.0),
            ("X", True, 0.0),
            ("Y", False, None),
        ],
    ),
    # One payload is synthetic and deliberately invalid UTF-8.
    "message_rates_stream": (
        {
            "run_messages": [
                *[(1, "t", timestamp_at(0), "é".encode())] * 2,
                (2, "t", timestamp_at(59.9), b"\xff"),
                (3, "t", timestamp_at(60), None),
            ]
        },
        [("t", timestamp_at(0), 3, 2, 3, 1), ("t", timestamp_at(60), 1, 1, 0, 1)],
    ),
    "cluster_traffic_windows_stream": (
        BUSY_STOP_TABLES
        | {
            "arrivals": [
                *BUSY_STOP_TABLES["arrivals"],
                make_arrival_row(299.9, None, "A", 5),
                make_arrival_row(300, "V1", "A", 5),
            ]
        },
        [
            (timestamp_at(0), 1, 4, 2),
            (timestamp_at(0), 2, 1, 1),
            (timestamp_at(300), 1, 1, 1),
        ],
    ),
    "crowding_alerts_stream": (
        BASE_TABLES
        | {
            "arrivals": [
                make_arrival_row(
                    pulled_at, f"V{bus}", "A", 600 + (bus >= buses_within_horizon)
                )
                for pulled_at, buses_within_horizon in (
                    (0, 5),
                    (9000, 6),
                    (9060, 4),
                    (9120, 5),
                )
                for bus in range(6)
            ]
        },
        [
            (1, timestamp_at(0), timestamp_at(9060), 2, 6),
            (1, timestamp_at(9120), None, 1, 5),
        ],
    ),
    "vehicle_last_seen_stream": (
        {
            "arrivals": [
                *(
                    make_arrival_row(60, "V", *arrival_args)
                    for arrival_args in (
                        ("A", -1),
                        ("null", 0),
                        ("B", 0, None),
                        ("B", 0, "9"),
                        ("a", 0),
                    )
                ),
                *(
                    make_arrival_row(pulled_at, "W", "A", eta)
                    for pulled_at, eta in ((0, 5), (60, None))
                ),
                make_arrival_row(0, "", "A", 5),
            ]
        },
        [
            ("V", timestamp_at(60), timestamp_at(60), 5, "B", "9", 0),
            ("W", timestamp_at(0), timestamp_at(60), 2, None, None, None),
        ],
    ),
    "vehicle_sessions_stream": (
        {
            "arrivals": [
                make_arrival_row(pulled_at, "V", "A", 5, line)
                for pulled_at, line in (
                    (800, "1"),
                    (800, "1"),
                    (920, "2"),
                    (1041, None),
                )
            ],
        },
        [
            ("V", timestamp_at(800), timestamp_at(920), 2, 3, 2),
            ("V", timestamp_at(1041), timestamp_at(1041), 1, 1, 0),
        ],
    ),
    "dedupe_predictions_stream": (
        {
            "arrivals": [
                *(
                    (timestamp_at(pulled_at), "V", None, None, None, 5, name)
                    for pulled_at, name in ((0, "Mill"), (90_000, "MILL"))
                ),
                (timestamp_at(0), "V", "null", None, None, 5, "Mill"),
            ]
        },
        [
            ("V", None, None, None, 5, timestamp_at(0), timestamp_at(90_000), 2),
            ("V", "null", None, None, 5, timestamp_at(0), timestamp_at(0), 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example, run concurrently because one small query leaves most cores idle."""

    def run_example(name: str, input_dir) -> list[tuple]:
        tables = InputTables(input_dir)
        for table_name, rows in EXAMPLES[name][0].items():
            tables.add(table_name, rows)
        return collect_rows(entry_points()[name](spark, tables.path))

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
