from collections import defaultdict
from fractions import Fraction
from random import Random

from stopwise.operators import areas
from stopwise.operators.hulls import compute_convex_hulls
from stopwise.plans.clustering import cluster_outlines
from stopwise.plans.shared_sql import STOP_TABLES_SQL
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

CLUSTER_MEMBER_SCHEMA = "cluster_id BIGINT, latitude DOUBLE, longitude DOUBLE"


def turn(a, b, c) -> Fraction:
    (ay, ax), (by, bx), (cy, cx) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def test_convex_hulls_of_grid_line_and_point(spark):
    members = [(1, lat, lon) for lat in range(5) for lon in range(5)] + [
        (2, n, -n) for n in range(4)
    ]
    members += [
        (3, 7, 7),
        (3, 7, 7),
        (3, None, 0),
        (None, 9, 9),
        (4, 1, 0),
        (4, 3, 0),
        (4, 2, 0),
    ]
    square = [(1, 1, 0, 0), (1, 2, 0, 4), (1, 3, 4, 4), (1, 4, 4, 0)]
    expected = [
        *square,
        (2, 1, 3, -3),
        (2, 2, 0, 0),
        (3, 1, 7, 7),
        (4, 1, 1, 0),
        (4, 2, 3, 0),
    ]
    assert (
        sorted(
            collect_rows(
                compute_convex_hulls(
                    create_df(spark, members, CLUSTER_MEMBER_SCHEMA).repartition(5)
                )
            )
        )
        == expected
    )


def test_hull_spanning_multiple_batches_keeps_all_vertices(spark):
    curve = [(1, lon * lon / 512, float(lon)) for lon in range(-150, 151)]
    interior_points = [
        (1, lat + step / 1024, lon)
        for _, lat, lon in curve[1:-1]
        for step in range(1, 90)
    ]
    hull = sorted(
        collect_rows(
            compute_convex_hulls(
                create_df(
                    spark, curve + interior_points, CLUSTER_MEMBER_SCHEMA
                ).coalesce(1)
            )
        )
    )
    assert [(cluster_id, *position) for cluster_id, _, *position in hull] == curve


def test_sample_hulls_are_strictly_convex_and_contain_all_stops(spark, sample_dir):
    members = defaultdict(set)
    hulls = defaultdict(list)
    statement = (
        f"WITH {STOP_TABLES_SQL} SELECT cluster_id, latitude, longitude FROM neighbours"
    )
    for cluster_id, *position in run_sql(statement, sample_dir)[1]:
        members[cluster_id].add(tuple(position))
    for cluster_id, _, *position in sorted(
        collect_rows(cluster_outlines(spark, sample_dir))
    ):
        hulls[cluster_id].append(tuple(position))
    assert hulls.keys() == members.keys()
    for cluster_id, hull in hulls.items():
        assert set(hull) <= members[cluster_id] and hull[0] == min(
            members[cluster_id], key=lambda point: point[::-1]
        )
        for i, vertex in enumerate(hull):
            assert all(
                turn(hull[i - 1], vertex, point) >= 0 for point in members[cluster_id]
            )
            assert len(hull) < 3 or turn(hull[i - 2], hull[i - 1], vertex) > 0


def test_radius_is_zero_for_coincident_points_and_null_for_single_point(spark):
    members = [(1, 51.50, -0.1), (1, 51.52, -0.1), (2, 1.0, 1.0), *[(3, 0.1, 51.3)] * 7]
    radii = dict(
        collect_rows(
            areas.radii(create_df(spark, members, CLUSTER_MEMBER_SCHEMA)),
            "cluster_id",
            "radius_km",
        )
    )
    assert (round(radii[1], 6), radii[2], radii[3]) == (1.111951, None, 0.0)


def test_silhouette_for_single_cluster_and_coincident_clusters(spark):
    assert collect_rows(
        areas.compute_centroid_silhouette(
            create_df(spark, [(1, 0, 0), (1, 1, 1)], CLUSTER_MEMBER_SCHEMA)
        )
    ) == [(1, 2, None, 0)]
    coincident_df = create_df(
        spark, [(1, 0.1, 0.1)] * 3 + [(2, 0.1, 0.1), (3, 5, 5)], CLUSTER_MEMBER_SCHEMA
    )
    assert_same_rows(
        areas.compute_centroid_silhouette(coincident_df),
        [(1, 3, 0.0, 0), (2, 1, 0.0, 0), (3, 1, 1.0, 0)],
    )


def test_cluster_drift_with_skewed_placeholder_ids_on_both_sides(spark):
    random = Random(1)
    stop_ids = [f"S{i}" for i in range(150)] + ["unknown"] * 50 + ["tbc"] * 30 + [None]
    clusterings = [
        [(random.choice(stop_ids), random.randrange(60)) for _ in range(300)]
        for _ in range(2)
    ]
    stored_df, new_df = (
        create_df(spark, pairs, "naptan_id STRING, cluster_id BIGINT")
        for pairs in clusterings
    )
    assert_same_rows(
        areas.compute_cluster_drift(stored_df, new_df),
        brute_force.cluster_drift(*clusterings),
    )
