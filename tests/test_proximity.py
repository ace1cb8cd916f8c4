import numpy as np
import pytest
from pyspark.sql.functions import lit

from stopwise.operators import dbscan_blocks, proximity
from stopwise.operators.dbscan import dbscan, radius_sweep
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.operators.stations import group_stations
from stopwise.sources.schemas import STOP_SCHEMA
from tests import brute_force
from tests.support import (
    POINT_SCHEMA,
    assert_same_rows,
    create_df,
    positions_to_stops,
    collect_rows,
    generate_positions,
)


def towns() -> list[tuple]:
    around_pole = [(89.998, longitude) for longitude in (-170.0, -60.0, 10.0, 120.0)]
    return (
        generate_positions(1, 400, spread=0.025)
        + generate_positions(2, 60, -17.0, 180.0, 0.005)
        + around_pole
        + [(0.0, 0.0)] * 4
    )


def compute_cluster_labels(spark, positions) -> list[tuple]:
    labelled_df = dbscan(create_df(spark, positions_to_stops(positions), POINT_SCHEMA))
    return [
        row[1:]
        for row in sorted(
            collect_rows(labelled_df, "naptan_id", "point_role", "cluster_id")
        )
    ]


def test_dbscan_labels_core_border_and_noise_points(spark):
    positions = [
        (latitude, -0.1)
        for latitude in (51.500, 51.501, 51.502, 51.503, 51.506, 51.600)
    ]
    assert compute_cluster_labels(spark, positions) == [("core", 0)] * 4 + [
        ("border", 0),
        ("noise", -1),
    ]


def test_dbscan_matches_brute_force_without_broadcasts(spark, as_if_large):
    assert compute_cluster_labels(spark, towns()) == brute_force.dbscan(
        towns(), 0.35, 4
    )


def test_dense_groups_merge_only_within_radius(spark):
    dense_groups = [(51.5, 1), (51.5032, 2), (51.5068, 3)]
    positions = [
        point
        for latitude, seed in dense_groups
        for point in generate_positions(seed, 700, latitude, spread=5e-5)
    ]
    labels = compute_cluster_labels(spark, positions)
    assert labels == brute_force.dbscan(positions, 0.35, 4)
    assert {label for _, label in labels} == {0, 1}


@pytest.mark.parametrize("cubes", [2, 5])
def test_clusters_and_border_points_span_block_boundaries(spark, monkeypatch, cubes):
    monkeypatch.setattr(dbscan_blocks, "BLOCK_CUBES", cubes)
    assert compute_cluster_labels(spark, towns()) == brute_force.dbscan(
        towns(), 0.35, 4
    )


def test_oversized_block_falls_back_to_cell_clustering_with_same_result(
    spark, monkeypatch
):
    positions = (
        towns()
        + generate_positions(3, 700, 51.6, spread=5e-5)
        + generate_positions(4, 700, 51.6032, spread=5e-5)
    )
    stops_df = create_df(spark, positions_to_stops(positions), POINT_SCHEMA)
    assert dbscan_blocks.fits_in_blocks(stops_df, 0.35)
    block_based_rows = collect_rows(radius_sweep(stops_df, [150, 350]))
    monkeypatch.setattr(dbscan_blocks, "MAX_BLOCK_PAIRS", 100_000)
    assert not dbscan_blocks.fits_in_blocks(stops_df, 0.35)
    assert compute_cluster_labels(spark, positions) == brute_force.dbscan(
        positions, 0.35, 4
    )
    assert_same_rows(radius_sweep(stops_df, [150, 350]), block_based_rows)


@pytest.mark.parametrize("most_pairs", [300, 600])
def test_clusters_and_border_points_span_oversized_and_regular_blocks(
    spark, monkeypatch, most_pairs
):
    monkeypatch.setattr(dbscan_blocks, "BLOCK_CUBES", 2)
    monkeypatch.setattr(dbscan_blocks, "MAX_BLOCK_PAIRS", most_pairs)
    assert not dbscan_blocks.fits_in_blocks(
        create_df(spark, positions_to_stops(towns()), POINT_SCHEMA), 0.35
    )
    assert compute_cluster_labels(spark, towns()) == brute_force.dbscan(
        towns(), 0.35, 4
    )


def test_splitting_dense_cells_finds_the_same_links(spark):
    gridded_stops = checkpoint_with_size(
        proximity.with_grid_cell(
            create_df(
                spark,
                positions_to_stops(generate_positions(4, 300, spread=0.005)),
                POINT_SCHEMA,
            ),
            lit(0.35),
        )
    )
    cells, *coordinates = zip(
        *collect_rows(gridded_stops.rows, "cell", "latitude", "longitude")
    )
    positions = np.transpose(coordinates)
    neighbour_pairs = np.argwhere(
        brute_force.distances_km(positions, positions) <= 0.35
    )
    expected = {(cells[i], cells[j]) for i, j in neighbour_pairs if cells[i] < cells[j]}
    assert_same_rows(proximity.find_linked_cells(gridded_stops, max_tests=2), expected)


def test_stop_pairs_have_no_duplicates_when_skewed_cubes_are_split(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(proximity, "CUBE_PIECE_ROWS", 3)
    stops = positions_to_stops(towns())
    distances = brute_force.distances_km(towns(), towns())
    expected = [
        (stops[a][0], stops[b][0], float(distances[a, b]))
        for a, b in np.argwhere(distances <= 0.35)
        if a < b
    ]
    assert_same_rows(
        proximity.find_stop_pairs(create_df(spark, stops, POINT_SCHEMA)), expected
    )


def test_stations_group_transitively_by_matching_names_and_duplicate_ids(spark):
    street_stops = [(f"M{i:02d}", "Mill", 51.5 + 0.003 * i, 0.0) for i in range(30)]
    other_stops = [
        ("M29", "Quay", 10.0, 10.0),
        ("A", "Quay", 10.001, 10.0),
        ("B", "mill", 51.5, 0.0),
    ]
    other_stops += [
        ("C", None, 51.5, 0.0),
        ("D", None, 51.5, 0.0),
        (None, "Mill", 51.497, 0.0),
        ("E", "Mill", 51.494, 0.0),
    ]
    expected = [
        (stop, "A", 31) for stop in ["A", *(row[0] for row in street_stops)]
    ] + [(stop, stop, 1) for stop in "BCDE"]
    assert_same_rows(
        group_stations(create_df(spark, street_stops + other_stops, STOP_SCHEMA)),
        expected,
    )
