import numpy as np
import pytest

from stopwise.operators.dbscan import with_core_distances
from stopwise.operators.nearest import nearest_cluster
from stopwise.operators.nearly_nearest import nearly_nearest_cluster
from stopwise.plans.spatial import approx_nearest_cluster
from stopwise.plans.spatial_sql import NEAREST_CLUSTER_FOR_POINTS
from tests.brute_force import distances_km
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    create_df,
    positions_to_stops,
    collect_rows,
    run_sql,
    generate_positions,
)

CLUSTERED_POINT_SCHEMA = f"{POINT_SCHEMA}, cluster_id BIGINT"


def generate_global_positions(seed: int, count: int) -> list[tuple]:
    """Generate `count` positions each: across a city, within a few metres, around the antimeridian, near a pole and worldwide."""
    regions = [
        (51.5, -0.1, 0.05),
        (51.5, -0.1, 1e-5),
        (-17.0, 180.0, 0.02),
        (89.99, 0.0, 0.02),
        (0.0, 0.0, 70.0),
    ]
    return [
        position
        for i, region in enumerate(regions)
        for position in generate_positions(10 * seed + i, count, *region)
    ]


def assign(spark, points, sites, **tolerances):
    clustered_stops_df = create_df(
        spark,
        [(*stop, i) for i, stop in enumerate(positions_to_stops(sites))],
        CLUSTERED_POINT_SCHEMA,
    )
    nearest_df = (nearly_nearest_cluster if tolerances else nearest_cluster)(
        create_df(spark, positions_to_stops(points), POINT_SCHEMA),
        clustered_stops_df,
        **tolerances,
    )
    _, cluster_ids, distances = zip(
        *sorted(collect_rows(nearest_df, "naptan_id", "cluster_id", "distance_km"))
    )
    return np.array(cluster_ids), np.array(distances)


@pytest.mark.parametrize(
    "sites",
    [
        generate_global_positions(1, 300),
        generate_positions(2, 1200),
        generate_positions(3, 33),
        generate_positions(4, 1),
    ],
    ids=len,
)
def test_finds_nearest_site_at_any_distance(spark, sites):
    points = generate_global_positions(5, 40) + sites[:5]
    assert assign(spark, points, sites)[1] == pytest.approx(
        distances_km(points, sites).min(axis=1), abs=1e-9
    )


def test_finds_nearest_site_without_broadcast(spark, as_if_large):
    points = generate_global_positions(6, 30)
    sites = generate_global_positions(7, 250)
    assert assign(spark, points, sites)[1] == pytest.approx(
        distances_km(points, sites).min(axis=1), abs=1e-9
    )


def test_breaks_ties_by_smallest_stop_id_then_cluster_id_and_ignores_invalid_stops(
    spark,
):
    stops = [
        (None, 0.0, 1.0, 0),
        ("B", 0.0, 1.0, 1),
        ("A", 0.0, -1.0, 3),
        ("A", 0.0, -1.0, 2),
    ]
    stops += [("0", 0.0, 0.0, None), ("1", None, 0.0, 9), ("2", 0.0, 360.0, 9)]
    nearest_df = nearest_cluster(
        create_df(spark, [("P", 0.0, 0.0), ("Q", None, 0.0)], POINT_SCHEMA),
        create_df(spark, stops, CLUSTERED_POINT_SCHEMA),
    )
    assert collect_rows(nearest_df, "naptan_id", "nearest_stop", "cluster_id") == [
        ("P", "A", 2)
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_approximate_search_is_within_tolerance_and_consistent_for_duplicate_positions(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    points = generate_global_positions(8, 60) * 2
    sites = generate_global_positions(9, 400)
    cluster_ids, distances = assign(
        spark, points, sites, slack_share=0.1, slack_km=0.02
    )
    exact_distances = distances_km(points, sites)
    assert distances == pytest.approx(
        exact_distances[np.arange(len(points)), cluster_ids], abs=1e-9
    )
    assert (distances <= 1.1 * exact_distances.min(axis=1) + 0.02).all()
    assert (cluster_ids[:300] == cluster_ids[300:]).all()


def test_approximate_assignment_is_within_tolerance_on_sample_data(spark, sample_dir):
    exact_distances = {
        point_id: distance
        for point_id, _, _, distance in run_sql(NEAREST_CLUSTER_FOR_POINTS, sample_dir)[
            1
        ]
    }
    rows = approx_nearest_cluster(spark, sample_dir).collect()
    assert sorted(row.point_id for row in rows) == sorted(exact_distances)
    assert all(
        row.is_assigned == (exact_distances[row.point_id] is not None) for row in rows
    )
    assert all(
        row.distance_km <= 1.1 * exact_distances[row.point_id] + 0.02
        for row in rows
        if row.is_assigned
    )


def test_core_distances_count_duplicates_and_the_point_itself(spark):
    positions = generate_global_positions(10, 80)
    positions += positions[:30] + positions[:10] * 2
    fourth_nearest_km = np.sort(distances_km(positions, positions), axis=1)[:, 3]
    expected = [
        (*stop, float(distance))
        for stop, distance in zip(positions_to_stops(positions), fourth_nearest_km)
    ]
    assert_same_rows(
        with_core_distances(
            create_df(spark, positions_to_stops(positions), POINT_SCHEMA)
        ),
        expected,
    )
    assert (
        collect_rows(
            with_core_distances(
                create_df(spark, positions_to_stops(positions[:3]), POINT_SCHEMA)
            ),
            "core_km",
        )
        == [(None,)] * 3
    )
