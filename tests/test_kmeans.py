import numpy as np
import pytest

from stopwise.operators import kmeans
from stopwise.plans.clustering import (
    kmeans_elbow,
    kmeans_stops,
    traffic_weighted_kmeans,
)
from stopwise.plans.shared_sql import STOP_TABLES_SQL
from tests import brute_force
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    create_df,
    positions_to_stops,
    collect_rows,
    run_sql,
    generate_positions,
)


def assert_good_fit(points, weights, centroids):
    inertia = brute_force.inertia(points, weights, centroids)
    assert (
        brute_force.inertia(
            points, weights, brute_force.lloyd_step(points, weights, centroids)
        )
        >= 0.99 * inertia
    )
    assert inertia <= 1.2 * brute_force.median_kmeans_inertia(
        points, weights, len(centroids)
    )


def assert_good_clustering(result_df, k: int, weight_expr: str = "1"):
    columns = [
        "latitude",
        "longitude",
        "centre_latitude",
        "centre_longitude",
        "cluster_id",
        weight_expr,
    ]
    data = np.array(collect_rows(result_df.selectExpr(*columns)))
    points = data[:, :2]
    assigned_centroids = data[:, 2:4]
    centroids = np.unique(data[:, 2:4], axis=0)
    assert (
        set(data[:, 4]) == set(range(k))
        and len(centroids) == len(np.unique(data[:, 2:5], axis=0)) == k
    )
    assert (
        ((points - assigned_centroids) ** 2).sum(axis=1)
        == brute_force.squared_distances(points, centroids).min(axis=1)
    ).all()
    assert_good_fit(points, data[:, 5], centroids)


def test_kmeans_clusters_sample_stops(spark, sample_dir):
    result_df = kmeans_stops(spark, sample_dir)
    expected = run_sql(
        f"WITH {STOP_TABLES_SQL} SELECT naptan_id, latitude, longitude FROM points",
        sample_dir,
    )[1]
    assert_same_rows(result_df.select("naptan_id", "latitude", "longitude"), expected)
    assert_good_clustering(result_df, 150)


def test_weighted_kmeans_weights_stops_by_arrival_count(spark, small_dir):
    result_df = traffic_weighted_kmeans(spark, small_dir)
    query = f"""WITH {STOP_TABLES_SQL} SELECT naptan_id, latitude, longitude, count(*)
        FROM (SELECT DISTINCT naptan_id, latitude, longitude FROM points) JOIN arrivals USING (naptan_id)
        WHERE naptan_id <> 'null' GROUP BY ALL"""
    assert_same_rows(
        result_df.select("naptan_id", "latitude", "longitude", "weight"),
        run_sql(query, small_dir)[1],
    )
    assert_good_clustering(result_df, 150, "weight")


def test_elbow_curve_reports_inertia_and_centroids_for_each_k(spark, sample_dir):
    points = np.array(
        run_sql(
            f"WITH {STOP_TABLES_SQL} SELECT latitude, longitude FROM points", sample_dir
        )[1]
    )
    weights = np.ones(len(points))
    curve = sorted(collect_rows(kmeans_elbow(spark, sample_dir)))
    assert [(k, count, len(centroids)) for k, count, _, centroids in curve] == [
        (k, len(points), k) for k in range(1, 21)
    ]
    assert curve[0][3][0] == pytest.approx(points.mean(axis=0), rel=1e-12)
    for _, _, inertia, centroids in curve:
        assert inertia == pytest.approx(
            brute_force.inertia(points, weights, np.array(centroids))
        )
        assert_good_fit(points, weights, np.array(centroids))


def test_kmeans_handles_isolated_outliers_and_is_independent_of_row_order(spark):
    stops = positions_to_stops(generate_positions(1, 6000) + [(0.0, 0.0), (-0.1, 51.5)])
    result_df = kmeans.kmeans(create_df(spark, stops, POINT_SCHEMA), 8)
    assert_good_clustering(result_df, 8)
    assert_same_rows(
        kmeans.kmeans(create_df(spark, stops[::-1], POINT_SCHEMA).repartition(3), 8),
        result_df,
    )


def test_k_is_capped_at_number_of_distinct_positions(spark):
    stops_df = create_df(
        spark, positions_to_stops(generate_positions(2, 3) * 3), POINT_SCHEMA
    )
    result_df = kmeans.kmeans(stops_df)
    assert {label for label, in collect_rows(result_df, "cluster_id")} == {0, 1, 2}
    assert result_df.where(
        "latitude != centre_latitude OR longitude != centre_longitude"
    ).isEmpty()
    assert collect_rows(kmeans.compute_elbow_curve(stops_df, range(1, 21)), "k") == [
        (1,),
        (2,),
        (3,),
    ]


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans,
        "_seed_centres",
        lambda *_: {3: np.array([[51.5, -0.1], [0.0, 0.0], [1.0, 1.0]])},
    )
    assert_good_clustering(
        kmeans.kmeans(
            create_df(
                spark, positions_to_stops(generate_positions(3, 100)), POINT_SCHEMA
            ),
            3,
        ),
        3,
    )
