from collections import defaultdict
from random import Random

from stopwise.operators.routes import infer_line_routes
from stopwise.plans.network import line_route_reconstruction
from stopwise.sources.tables import Tables
from tests.support import make_arrival_row, timestamp_at, collect_rows, run_sql


def collect_stop_lists(routes_df, role: str = "main") -> dict[tuple, list[str]]:
    stop_lists = defaultdict(list)
    routes_df = routes_df.where(f"role = '{role}'")
    for line, direction, stop_no, stop in sorted(
        collect_rows(routes_df, "line_id", "direction", "stop_no", "naptan_id")
    ):
        stop_lists[line, direction].append(stop)
        assert stop_no == len(stop_lists[line, direction])
    return stop_lists


def generate_itineraries(
    line: str, route: list[str], rng: Random, laps: int = 8, bus: str = "bus"
) -> list[tuple]:
    """Generate arrival rows for sliding windows over a looping route, randomly dropping or lowercasing some stop IDs."""
    rows = []
    for pull in range(laps * len(route)):
        for step in range(6):
            stop = route[(pull + step) % len(route)]
            random_value = rng.random()
            if random_value > 0.04:
                rows.append(
                    make_arrival_row(
                        60 * pull,
                        f"{bus} {line}",
                        stop.lower() if random_value > 0.98 else stop,
                        90 * step,
                        line,
                    )
                )
    return rows


def test_reconstructs_bidirectional_and_circular_routes_from_noisy_itineraries(
    spark, tables
):
    outbound = ["T0", "E1", "E2", "X3", "E4", "E5", "E6", "T7"]
    inbound = [stop.replace("E", "W") for stop in reversed(outbound)]
    circular = [f"C{i}" for i in range(7)]
    rng = Random(1)
    tables.add(
        "stops",
        [
            (stop, None, 51.5, 0.01 * int(stop[1]), timestamp_at(0))
            for stop in {*outbound, *inbound}
        ],
    )
    tables.add(
        "arrivals",
        generate_itineraries("1", outbound[:-1] + inbound[:-1], rng)
        + generate_itineraries("2", circular, rng),
    )
    stop_lists = collect_stop_lists(line_route_reconstruction(spark, tables.path))
    assert stop_lists.keys() == {("1", 1), ("1", 2), ("2", 1)}
    assert sorted([stop_lists["1", 1], stop_lists["1", 2]]) == [outbound, inbound]
    assert stop_lists["2", 1] == [*circular, "C0"]


def test_preserves_rarely_served_branch_and_all_legs(spark, tables):
    outbound = [f"E{i}" for i in range(9)]
    inbound = [f"W{i}" for i in range(7, 0, -1)]
    branch_stops, rng = ["N1", "N2", "N3"], Random(2)
    tables.add(
        "stops",
        [
            (stop, None, 51.5, 0.01 * int(stop[1]), timestamp_at(0))
            for stop in outbound + inbound
        ],
    )
    tables.add(
        "stops",
        [
            (stop, None, 51.5 + 0.01 * int(stop[1]), 0.035, timestamp_at(0))
            for stop in [*branch_stops, "S1", "S2"]
        ],
    )
    rows = generate_itineraries("1", outbound + inbound, rng, laps=19)
    rows += generate_itineraries(
        "1",
        [*outbound[:5], *branch_stops, "S2", "S1", *inbound[3:]],
        rng,
        laps=1,
        bus="other",
    )
    tables.add("arrivals", rows)
    routes_df = line_route_reconstruction(spark, tables.path)
    main_routes = collect_stop_lists(routes_df)
    branches = collect_stop_lists(routes_df, "branch")
    outbound_key, inbound_key = sorted(main_routes, key=main_routes.get)
    assert (main_routes[outbound_key], main_routes[inbound_key]) == (
        outbound,
        ["E8", *inbound, "E0"],
    )
    assert branches == {
        outbound_key: ["E4", *branch_stops],
        inbound_key: ["N3", "S2", "S1", "W4"],
    }
    legs = {
        (row[2], next_row[2])
        for row, next_row in zip(rows, rows[1:])
        if row[:2] == next_row[:2]
    }
    assert routes_df.where("stop_no > 1 AND NOT after_gap").count() == len(legs)


def test_stitches_route_fragments_in_order_across_unobserved_gap(spark, tables):
    trips = [[f"E{i}" for i in range(9)], ["W3", "W2", "W1"], ["W8", "W7", "W6"]]
    tables.add(
        "stops",
        [
            (stop, None, 51.5, 0.01 * int(stop[1]), timestamp_at(0))
            for trip in trips
            for stop in trip
        ],
    )
    tables.add(
        "arrivals",
        [
            make_arrival_row(0, trip[0], stop, 60 * step)
            for trip in trips
            for step, stop in enumerate(trip)
        ],
    )
    routes_df = line_route_reconstruction(spark, tables.path)
    assert collect_stop_lists(routes_df) == {
        ("1", 1): trips[0],
        ("1", 2): trips[2] + trips[1],
    }
    assert collect_rows(routes_df.where("after_gap"), "naptan_id") == [("W3",)]


def test_nearly_all_sample_lines_have_both_directions(spark, sample_dir):
    stop_lists = collect_stop_lists(line_route_reconstruction(spark, sample_dir))
    lines = {line for line, _ in stop_lists}
    assert {direction for _, direction in stop_lists} == {1, 2}
    assert sum(
        (line, 1) in stop_lists and (line, 2) in stop_lists for line in lines
    ) >= 0.95 * len(lines)


def test_routes_from_earlier_days_cover_most_hops_of_held_out_day(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    [(last_day,)] = run_sql("SELECT max(pulled_at)::DATE FROM arrivals", sample_dir)[1]
    stop_lists = collect_stop_lists(
        infer_line_routes(
            tables["arrivals"].where(f"date(pulled_at) < '{last_day}'"), tables["stops"]
        )
    )
    legs = {
        (line, *leg)
        for (line, _), stops in stop_lists.items()
        for leg in zip(stops, stops[1:])
    }
    query = f"""
        SELECT line_id, lag(naptan_id) OVER (PARTITION BY pulled_at, vehicle_id ORDER BY time_to_station) AS origin,
               naptan_id
        FROM arrivals WHERE pulled_at >= '{last_day}' AND vehicle_id <> '' AND naptan_id <> 'null'
         AND line_id IS NOT NULL AND time_to_station BETWEEN 0 AND 1800 QUALIFY origin <> naptan_id"""
    hops = run_sql(query, sample_dir)[1]
    assert sum(hop in legs for hop in hops) >= 0.85 * len(hops)
