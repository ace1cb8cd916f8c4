from collections import Counter

import numpy as np
import pytest

from stopwise.jobs.clustering import cluster_stops_job, clustering_study_job
from stopwise.operators import ward as ward_module
from stopwise.operators.ward import ward, build_ward_tree
from stopwise.plans.clustering import (
    recluster_drift,
    ward_merge_tree,
    ward_threshold_sweep,
)
from stopwise.plans.shared_sql import STOP_TABLES_SQL
from stopwise.sources.published import read_published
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


@pytest.fixture(scope="module")
def sample(small_dir):
    """Return the stop IDs and (latitude, longitude) positions of the sample dataset's points."""
    rows = run_sql(
        f"WITH {STOP_TABLES_SQL} SELECT naptan_id, latitude, longitude FROM points",
        small_dir,
    )[1]
    return np.array([row[0] for row in rows], object), np.array(
        [row[1:] for row in rows]
    )


def first_stop(stop_ids):
    return min((stop for stop in stop_ids if stop is not None), default=None)


def radii(positions, labels) -> list[float]:
    clusters = (positions[labels == label] for label in set(labels))
    return [
        brute_force.distances_km(cluster, [cluster.mean(axis=0)]).mean()
        for cluster in clusters
        if len(cluster) > 1
    ]


def test_merge_cost_increases_with_cluster_size(spark):
    stops_df = create_df(
        spark,
        positions_to_stops(
            (latitude, -0.1) for latitude in (51.50, 51.51, 51.555, 51.70)
        ),
        POINT_SCHEMA,
    )
    expected = [(0, 2, "S00000"), (0, 2, "S00000"), (1, 1, "S00002"), (2, 1, "S00003")]
    assert_same_rows(
        ward(stops_df).select("cluster_id", "cluster_size", "first_stop"), expected
    )


POINT_DISTRIBUTIONS = {
    "towns": generate_positions(1, 500, spread=0.2)
    + generate_positions(2, 200, -33.0, 151.0)
    + [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0)],
    "street": [
        (latitude, 0.0) for latitude, _ in generate_positions(3, 400, spread=0.5)
    ],
    "crowd": generate_positions(4, 400, spread=1e-5) + generate_positions(5, 100),
    "heavy spots": generate_positions(6, 80, spread=0.02) * 8,
    "widening road": [
        (51 + 0.002 * step * (1 + step / 1000), 0.0) for step in range(150)
    ],
    "within one grid step": generate_positions(7, 100, spread=1e-9),
}


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_tiled_ward_matches_sequential_ward_within_tile_size_limit(
    spark, monkeypatch, shape
):
    original_tile_class = ward_module._Tile

    def make_bounded_tile(clusters, low, high):
        if len(clusters) > 40:
            raise MemoryError(f"A tile of {len(clusters)} clusters")
        return original_tile_class(clusters, low, high)

    monkeypatch.setattr(ward_module, "_Tile", make_bounded_tile)
    positions = POINT_DISTRIBUTIONS[shape]
    thresholds = (0.0003, 0.001)
    tree = build_ward_tree(
        create_df(spark, positions_to_stops(positions), POINT_SCHEMA),
        thresholds,
        tile_clusters=40,
    )
    roots = {
        (threshold_index, (latitude, longitude)): node
        for latitude, longitude, _, node, threshold_index in collect_rows(tree.roots())
    }
    assert len(tree.passes) > 1
    for threshold_index, threshold in enumerate(thresholds):
        expected = brute_force.groups(
            positions, brute_force.ward(positions, threshold)[0]
        )
        assert (
            brute_force.groups(
                positions, [roots[threshold_index, position] for position in positions]
            )
            == expected
        )


def test_grid_with_tied_costs_completes_all_merges_below_threshold(spark):
    grid_points = [
        (None, lat_index / 128, lon_index / 128)
        for lat_index in range(20)
        for lon_index in range(20)
    ]
    tree = build_ward_tree(
        create_df(spark, grid_points, POINT_SCHEMA), tile_clusters=40
    )
    clusters_df = (
        tree.labels()
        .rows.groupBy("cluster_id", "cluster_size")
        .avg("latitude", "longitude")
    )
    cluster_stats = np.array(collect_rows(clusters_df))
    sizes = cluster_stats[:, 1]
    centroids = np.radians(cluster_stats[:, 2:])
    size_weights = 2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    remaining_costs = np.sqrt(
        size_weights * brute_force.squared_distances(centroids, centroids)
    )[~np.eye(len(sizes), dtype=bool)]
    merge_costs = [cost for cost, in collect_rows(tree.merges(), "cost")]
    assert max(merge_costs) < 0.001 <= remaining_costs.min() and len(merge_costs) + len(
        sizes
    ) == sizes.sum() == len(grid_points)


def test_cluster_job_overwrites_table_and_reports_unclustered_stops(
    spark, small_dir, sample, output, caplog
):
    stop_ids, positions = sample
    labels = brute_force.ward(positions, 0.001)[0]
    expected = [
        (
            stop,
            *position,
            int((labels == label).sum()),
            first_stop(stop_ids[labels == label]),
        )
        for stop, position, label in zip(stop_ids, positions.tolist(), labels)
    ]
    cluster_stops_job(spark, small_dir, output, method="kmeans", k=2)
    with caplog.at_level("INFO", "stopwise"):
        result_df = cluster_stops_job(spark, small_dir, output)
    assert_same_rows(result_df.drop("common_name", "cluster_id"), expected)
    assert {label for label, in collect_rows(result_df, "cluster_id")} == set(
        range(len(set(labels)))
    )
    assert_same_rows(
        read_published(spark, f"{output}/clustered_stops"),
        result_df.drop("cluster_size", "first_stop"),
    )
    unclustered_count = read_published(spark, f"{output}/unplaced_stops").count()
    assert [(unclustered_count + len(stop_ids),)] == run_sql(
        "SELECT count(*) FROM stops", small_dir
    )[1]
    assert f"Wrote {len(stop_ids)} rows" in caplog.text


def test_merge_tree_matches_brute_force(spark, small_dir, sample):
    stop_ids, positions = sample
    expected = []
    for cost, *children in brute_force.ward(positions, 0.001)[1]:
        first_stops = sorted(
            (first_stop(stop_ids[child]) for child in children),
            key=lambda stop: (stop is None, stop),
        )
        if cost > 0:
            centroid = positions[np.concatenate(children)].mean(axis=0)
            expected.append(
                (
                    *first_stops,
                    *sorted(map(len, children)),
                    float(cost),
                    *centroid.tolist(),
                )
            )
    assert_same_rows(ward_merge_tree(spark, small_dir), expected)


def test_threshold_sweep_matches_brute_force(spark, small_dir, sample):
    expected = []
    for threshold in (250, 500, 1000, 2000):
        labels = brute_force.ward(sample[1], threshold / 1e6)[0]
        sizes = list(Counter(labels).values())
        expected.append(
            (
                threshold,
                len(sizes),
                sizes.count(1),
                max(sizes),
                float(np.mean(radii(sample[1], labels))),
            )
        )
    assert_same_rows(ward_threshold_sweep(spark, small_dir), expected)


def test_recluster_drift_matches_brute_force(spark, small_dir, sample):
    stored_labels = run_sql(
        f"WITH {STOP_TABLES_SQL} SELECT naptan_id, cluster_id FROM labelled", small_dir
    )[1]
    recomputed_labels = zip(sample[0], brute_force.ward(sample[1], 0.001)[0])
    assert_same_rows(
        recluster_drift(spark, small_dir),
        brute_force.cluster_drift(stored_labels, recomputed_labels),
    )


def test_clustering_study_summarises_dbscan_kmeans_and_ward(
    spark, small_dir, sample, output
):
    stop_ids, positions = sample
    dbscan_labels = [label for _, label in brute_force.dbscan(positions, 0.35, 4)]
    ward_labels = brute_force.ward(positions, 0.001)[0]
    radius_stats = (
        round(float(statistic(radii(positions, ward_labels))), 2)
        for statistic in (np.mean, max, min)
    )
    expected = (
        len(stop_ids),
        len(set(dbscan_labels)),
        dbscan_labels.count(-1),
        150,
        len(set(ward_labels)),
        *radius_stats,
    )
    assert collect_rows(clustering_study_job(spark, small_dir, output)) == [expected]
    points_df = read_published(spark, f"{output}/labelled_points")
    assert points_df.dropna(
        subset=["dbscan_id", "kmeans_id", "ward_id"]
    ).count() == len(stop_ids)
    sizes = dict(collect_rows(read_published(spark, f"{output}/dbscan_sizes")))
    assert set(sizes) == set(dbscan_labels) and sum(sizes.values()) == sum(
        stop is not None for stop in stop_ids
    )
