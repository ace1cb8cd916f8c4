import math
from random import Random

import pytest

from stopwise.operators import components
from stopwise.operators.components import connected_components
from stopwise.operators.paths import shortest_paths_to_targets
from stopwise.plans.network import ride_time_to_interchange
from stopwise.plans.network_sql import SEGMENT_RUN_TIMES
from stopwise.plans.shared_sql import SIGHTINGS_SQL
from stopwise.plans.spatial import station_groups
from stopwise.plans.spatial_sql import STATION_GROUPS
from tests.brute_force import groups
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_same_rows, create_df, collect_rows, run_sql


def compute_shortest_distances(edges, targets) -> dict:
    distances = dict.fromkeys(targets, 0.0)
    improved = True
    while improved:
        improved = False
        for source, target, cost in edges:
            if distances.get(target, math.inf) + cost < distances.get(source, math.inf):
                distances[source], improved = distances[target] + cost, True
    return distances


@pytest.mark.parametrize("block_edges", [300, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, block_edges):
    shuffled = Random(1).sample(range(1000, 1500), 500)
    edges = [(n, n + 1) for n in range(599)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2000, n) for n in range(2000, 2500)]
    labels_df = connected_components(
        create_df(spark, [*edges, (9, 8), (3000, 3000)], "a BIGINT, b BIGINT"),
        block_edges,
    )
    expected = [list(range(600)), sorted(shuffled), list(range(2000, 2500)), [3000]]
    assert groups(*zip(*collect_rows(labels_df))) == expected


def test_shortest_paths_across_blocks(spark):
    rng = Random(2)
    edges = [(n + 1, n, float(rng.randrange(9))) for n in range(300)] + [
        (400, 401, 1.0),
        (0, 402, 1.0),
    ]
    edges += [
        (rng.randrange(300), rng.randrange(300), float(rng.randrange(200)))
        for _ in range(25)
    ]
    edges_df = create_df(
        spark, edges, "source INT, target INT, cost DOUBLE"
    ).selectExpr("*", "source DIV 50 AS region")
    distances_df = shortest_paths_to_targets(
        edges_df, create_df(spark, [(0,), (500,)], "node INT"), block_links=100
    )
    assert dict(collect_rows(distances_df)) == compute_shortest_distances(
        edges, [0, 500]
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_ride_time_to_interchange_matches_reference(spark, sample_dir, tables, source):
    tables.add("arrivals", make_edge_case_rows()["arrivals"][:300])
    data_dir = sample_dir if source == "sample" else tables.path
    edges = run_sql(
        f"SELECT from_stop, to_stop, median_seconds FROM ({SEGMENT_RUN_TIMES})",
        data_dir,
    )[1]
    query = f"""WITH {SIGHTINGS_SQL} SELECT naptan_id, count(DISTINCT line_id) >= 3
        FROM traceable WHERE time_to_station BETWEEN 0 AND 1800 GROUP BY naptan_id"""
    stops = run_sql(query, data_dir)[1]
    ride_times = compute_shortest_distances(
        edges, [stop for stop, is_interchange in stops if is_interchange]
    )
    assert_same_rows(
        ride_time_to_interchange(spark, data_dir),
        [(*stop, ride_times.get(stop[0])) for stop in stops],
    )


def test_station_groups_match_sql_with_multilevel_connected_components(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(components, "BLOCK_EDGES", 60)
    assert_same_rows(
        station_groups(spark, small_dir), run_sql(STATION_GROUPS, small_dir)[1]
    )
