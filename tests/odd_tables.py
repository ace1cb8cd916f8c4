"""Synthetic input tables for a small network, covering the edge cases their schemas allow."""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.support import InputTables

HUB = "HUB"
# Towns in London, across the antimeridian and around the North Pole.
TOWNS = [
    (51.5, -0.1, 0.008, 0.012),
    (-16.8, 180.0, 0.004, 0.004),
    (89.997, 0.0, 0.003, 180.0),
]
STOP_IDS = [f"S{number}" for number in range(70)] + [
    "s1",
    "S1 ",
    "～",
    "\U0001f68f",
    HUB,
]
NAMES = [
    "Mill",
    "mill",
    " Mill ",
    'The "Old", Mill',
    "back\\slash",
    "#1",
    "Café",
    "Café",
    "null",
    "",
    None,
]
BAD_POSITIONS = [
    (None, None),
    (51.5, None),
    (math.nan, 0.0),
    (91.0, 0.0),
    (0.0, -180.5),
    (0.0, 0.0),
    (-0.0, 0.0),
]

# Pull times span the test session time zone's spring DST gap and the network's autumn DST transition.
PULL_TIMES = [
    start + timedelta(seconds=seconds)
    for start in (datetime(2025, 3, 9, 1, 57), datetime(2025, 10, 26, 0, 56))
    for seconds in (0, 60.5, 180.5, 300.500001, 600.500001, 660)
]


def _position(random: Random) -> tuple[float, float]:
    latitude, longitude, lat_spread, lon_spread = random.choice(TOWNS)
    return (
        latitude + random.uniform(-lat_spread, lat_spread),
        (longitude + random.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
    )


def _with_duplicates(rows: list, random: Random) -> list:
    rows = rows + random.choices(rows, k=len(rows) // 8)
    random.shuffle(rows)
    return rows


def _make_stops(random: Random) -> list[tuple]:
    stop_ids = (
        STOP_IDS
        + random.choices(STOP_IDS, k=15)
        + [HUB] * 12
        + [None, None, "null", "naptanId", ""]
    )
    positions = [
        random.choice(BAD_POSITIONS) if random.random() < 0.15 else _position(random)
        for _ in stop_ids
    ]
    rows = [
        (stop_id, random.choice(NAMES), *position, random.choice(PULL_TIMES))
        for stop_id, position in zip(stop_ids, positions)
    ]
    return _with_duplicates(rows, random)


def _make_clustered_stops(stops: list[tuple], random: Random) -> list[tuple]:
    rows = [
        (*stop[:4], random.choice([-1, 0, 1, 2, 3, 2**40, None]))
        for stop in stops
        if random.random() < 0.6
    ]
    shared_position = _position(random)
    rows += [
        (stop_id, "Twin", *shared_position, cluster_id)
        for stop_id, cluster_id in ((None, 0), ("T2", 1), ("T1", 3), ("T1", 2))
    ]
    return _with_duplicates(
        [*rows, ("ALONE", "Alone", 40.0, 3.0, 7), ("NOWHERE", None, None, None, 8)],
        random,
    )


def _arrivals(random: Random) -> list[tuple]:
    vehicle_ids = [f"V{i}" for i in range(9)] + ["V0"] * 4 + ["v1", "", None]
    stop_ids = (
        STOP_IDS
        + [HUB] * 30
        + [f"NEW{i}" for i in range(25)]
        + ["NOWHERE", "T1", "null", "", None]
    )
    boundary_values = [
        None,
        -5,
        0,
        30,
        60,
        61,
        600,
        601,
        1200,
        1201,
        1800,
        1801,
        60_000,
        60_001,
    ]
    rows = []
    for pulled_at in PULL_TIMES:
        for _ in range(random.choice([3, 150, 150])):
            age_seconds = random.choice([None, -20, 0, 60, 60.000001, 86_400])
            feed_ts = (
                None
                if age_seconds is None
                else pulled_at - timedelta(seconds=age_seconds)
            )
            time_to_station = (
                random.choice(boundary_values)
                if random.random() < 0.4
                else random.randrange(1300)
            )
            line_id = random.choice(["1", "1", "2", "n3", "", None])
            station_name = random.choice(
                [
                    "Quillmoor Cross Interchange",
                    "Quillmoor Cross Interchange ",
                    "Mill",
                    None,
                ]
            )
            rows.append(
                (
                    pulled_at,
                    random.choice(vehicle_ids),
                    random.choice(stop_ids),
                    line_id,
                    feed_ts,
                    time_to_station,
                    station_name,
                )
            )
    return _with_duplicates(rows, random)


def _maybe_corrupt_response(body: str, random: Random) -> tuple[int | None, str | None]:
    """Return an HTTP status and body, deliberately corrupted with probability 1/3."""
    if random.random() < 2 / 3:
        return 200, body
    bad_responses = [
        (None, None),
        (503, body),
        (200, None),
        (200, ""),
        (200, body[:-1]),
        (200, body + "x"),
        (200, "[]"),
    ]
    return random.choice(
        [
            *bad_responses,
            (200, '{"lat": 1}'),
            (200, "[1, null]"),
            (200, "null"),
            (200, "<html>"),
        ]
    )


def _make_feed_responses(arrivals: list[tuple], random: Random) -> list[tuple]:
    responses = []
    for _ in range(60):
        items = [
            {
                "vehicleId": vehicle_id,
                "naptanId": stop_id,
                "lineId": line_id,
                "timestamp": f"{feed_ts:%Y-%m-%dT%H:%M:%S.%f}9Z" if feed_ts else "n/a",
                "timeToStation": "due" if time_to_station is None else time_to_station,
                "stationName": station_name,
                "nested": {"vehicleId": "other"},
            }
            for _, vehicle_id, stop_id, line_id, feed_ts, time_to_station, station_name in random.sample(
                arrivals, 6
            )
        ]
        items.insert(
            random.randrange(6),
            random.choice([{}, {}, None, 7, "text", [{"naptanId": "S1"}]]),
        )
        responses.append(
            (
                random.choice(PULL_TIMES[:-1]),
                *_maybe_corrupt_response(
                    json.dumps(items, indent=random.choice([None, 1])), random
                ),
            )
        )
    responses = _with_duplicates([*responses, (PULL_TIMES[-1], 200, "[]")], random)
    return [
        (
            response_id,
            pulled_at,
            pulled_at + timedelta(seconds=random.randrange(200)),
            status,
            body,
        )
        for response_id, (pulled_at, status, body) in enumerate(responses)
    ]


def _make_stop_object(random: Random) -> dict:
    latitude, longitude = _position(random)
    child = {"commonName": "Stand", "lat": 1, "lon": 2}
    details = {
        "commonName": random.choice(NAMES),
        "lat": random.choice([latitude] * 5 + ["tbc"]),
        "lon": longitude,
    }
    return {"naptanId": "PARENT", "children": [child], **details}


def _make_stop_files(random: Random) -> list[tuple]:
    invalid_lines = [
        "naptanId,commonName,latitude,longitud",
        '"naptanId",x',
        "",
        "NEW1,short",
        'NEW2,"open,1,2',
    ]
    invalid_lines += [",,,", "S3,x,tbc,1"]
    files = []
    for file_id, pulled_at in enumerate(PULL_TIMES):
        lines = random.sample(invalid_lines, 3)
        for stop_id in random.sample([*STOP_IDS, "NEW3", "NEW4", "null"], 8):
            name = (random.choice(NAMES) or "").replace('"', '""')
            lines.append('{},"{}",{},{}'.format(stop_id, name, *_position(random)))
        random.shuffle(lines)
        folder = random.choice(
            ["flat", f"{pulled_at:year=%Y/month=%m/day=%d/hour=%H/minute=%M}"]
        )
        files.append(
            (
                file_id,
                f"catalogue/{folder}/{file_id}.csv",
                pulled_at,
                random.choice(["\n", "\r\n"]).join(lines),
            )
        )
    return [*files, (99, "catalogue/flat/empty.csv", PULL_TIMES[0], "")]


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    random = Random(seed)
    stops = _make_stops(random)
    arrivals = _arrivals(random)
    requested_ids = [f"NEW{i}" for i in range(22)] + ["S1", "null"]
    payloads = [
        None,
        b"",
        b" ok \r\n",
        b"\xff\xfe",
        b"\xed\xa0\x80",
        "déjà \U0001f68c".encode(),
    ]
    bulk_items = [
        [
            random.choice([_make_stop_object(random), None])
            for _ in range(random.choice([3, 3, 2]))
        ]
        for _ in range(20)
    ]
    messages = [
        (
            n,
            random.choice(["a", "A"]),
            random.choice(PULL_TIMES),
            random.choice(payloads),
        )
        for n in range(60)
    ]
    return {
        "arrivals": arrivals,
        "stops": stops,
        "later_arrivals": arrivals[::3],
        "later_stops": stops[::2],
        "clustered_stops": _make_clustered_stops(stops, random),
        "feed_responses": _make_feed_responses(arrivals, random),
        "snapshot_runs": [
            (1, PULL_TIMES[7], "published", PULL_TIMES[11]),
            (2, PULL_TIMES[9], "published", None),
            (3, PULL_TIMES[9], "published", PULL_TIMES[10]),
            (4, PULL_TIMES[10], "failed", PULL_TIMES[11]),
            (5, PULL_TIMES[11] + timedelta(hours=1), "published", None),
        ],
        "stop_files": _make_stop_files(random),
        "stop_responses": [
            (
                n,
                random.choice(requested_ids),
                random.choice(PULL_TIMES),
                *_maybe_corrupt_response(json.dumps(_make_stop_object(random)), random),
            )
            for n in range(60)
        ],
        "bulk_responses": [
            (
                n,
                "A, b,",
                PULL_TIMES[0],
                *_maybe_corrupt_response(json.dumps(items), random),
            )
            for n, items in enumerate(bulk_items)
        ],
        "lookup_failures": [
            (
                random.choice(requested_ids),
                random.choice(PULL_TIMES),
                random.choice([None, 404, 429]),
            )
            for _ in range(40)
        ],
        "probe_points": [
            (n, *position)
            for n, position in enumerate(
                [
                    *BAD_POSITIONS,
                    (-90.0, 0.0),
                    (10.0, -180.0),
                    *map(_position, [random] * 40),
                ]
            )
        ],
        "run_messages": _with_duplicates(messages, random),
    }


def populate_tables(
    tables: InputTables, rows_by_table: dict[str, list[tuple]], without: str = ""
) -> InputTables:
    for name, table_rows in rows_by_table.items():
        if name != without:
            tables.add(name, table_rows)
    return tables
