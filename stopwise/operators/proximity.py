"""Fixed-radius neighbour search on the sphere, using equi-joins on a grid of cubes over unit vectors.

The operators expect rows indexed by :func:`with_grid_cell`. Rows can only be neighbours within the same ``layer``,
and each layer has its own radius, so one job can process many names or many radii.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, shiftright, when, xxhash64

from stopwise.functions.geo import (
    AXES,
    CHORD_TOLERANCE,
    COORDINATE_COLUMNS,
    bounding_box_aggregates,
    chord,
    distance_km,
    vector_norm_sql,
    unit_vector,
)
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    Sized,
    repartition_for_parallelism,
    estimate_group_sizes,
    checkpoint_with_size,
    target_parallelism,
    task_count_for_rows,
)
from stopwise.sources.workspace import checkpoint_rows

WALKING_KM = 0.35
CUBE_PIECE_ROWS = 1000
MAX_CELL_PAIR_TESTS = 100_000

_CUBE = ["layer", "cube_x", "cube_y", "cube_z"]
_BLOCK = ["layer", "block_x", "block_y", "block_z"]
# A block is 2 ** _BLOCK_BITS cubes wide.
_BLOCK_BITS = 2
_CUBES_PER_ROW = 8
_LINK = ["cell", "other_cell"]
# Cell side as a fraction of the radius, chosen so that the cell's diagonal is just under the radius.
_CELL_SIDE = 0.9999 / math.sqrt(3)
_MAX_SPLITS = 30
_STRAIGHT_LINE = vector_norm_sql("{axis} - other_{axis}")
_BOX_GAP = vector_norm_sql(
    "greatest(low_{axis} - other_high_{axis}, other_low_{axis} - high_{axis}, 0)"
)


def _cell_key(depth: int = 0) -> Column:
    cell_indices = ", ".join(
        f"floor({axis} / (chord * {_CELL_SIDE}D) * {1 << depth})" for axis in AXES
    )
    return expr(f"concat_ws('|', layer, {cell_indices})")


def with_grid_cell(
    points: DataFrame, radius_km: Column, layer: Column | None = None
) -> DataFrame:
    """Add the grid index columns, including ``cell``: a cube small enough that all rows in it are neighbours."""
    layer = lit("") if layer is None else layer.cast("string")
    vectors_df = points.withColumns(
        {"layer": layer, "radius_km": radius_km, **unit_vector()}
    )
    return vectors_df.withColumn("chord", chord("radius_km")).withColumn(
        "cell", _cell_key()
    )


def _with_other_prefix(df: DataFrame, *shared_columns: str) -> DataFrame:
    return df.toDF(
        *(name if name in shared_columns else f"other_{name}" for name in df.columns)
    )


def _pair_distance_km() -> Column:
    return distance_km(*COORDINATE_COLUMNS, "other_latitude", "other_longitude")


def _are_neighbours() -> Column:
    """Check the great-circle distance against the radius, after a cheap Euclidean test that rules out most pairs."""
    return expr(f"{_STRAIGHT_LINE} <= chord + {CHORD_TOLERANCE}") & (
        _pair_distance_km() <= col("radius_km")
    )


def _explode_range(first: str, last: str) -> Column:
    return expr(f"explode(sequence({first}, {last}))")


def _join_in_blocks(
    df: DataFrame, targets_df: DataFrame, cube_ranges: dict[str, list[str]], count: int
) -> DataFrame:
    """Shuffle-join about ``count`` rows to the targets within their ``cube_ranges``.

    Cubes are partitioned by block. A row is therefore shuffled once per block that it probes, about twice, and is
    only exploded per cube after the shuffle. The targets of a hot block are salted.
    """
    for axis, (first, last) in cube_ranges.items():
        df = df.withColumn(
            f"block_{axis}",
            _explode_range(f"{first} >> {_BLOCK_BITS}", f"{last} >> {_BLOCK_BITS}"),
        )
        targets_df = targets_df.withColumn(
            f"block_{axis}", shiftright(f"cube_{axis}", _BLOCK_BITS)
        )
    partitioner = SkewAwarePartitioner(
        estimate_group_sizes(targets_df, _BLOCK, CUBE_PIECE_ROWS), CUBE_PIECE_ROWS
    )
    salted_keys = [*_BLOCK, "piece"]
    num_partitions = max(
        task_count_for_rows(df.sparkSession, _CUBES_PER_ROW * count),
        target_parallelism(df.sparkSession),
    )
    probes_df, targets_df = (
        side_df.withColumn(
            "task", pmod(F.hash(*salted_keys), num_partitions)
        ).repartitionById(num_partitions, "task")
        for side_df in (
            partitioner.in_every_piece(df),
            partitioner.in_one_piece(targets_df, xxhash64(*targets_df.columns)),
        )
    )
    for axis, (first, last) in cube_ranges.items():
        block_start = f"(block_{axis} << {_BLOCK_BITS})"
        block_end = f"((block_{axis} + 1) << {_BLOCK_BITS})"
        probes_df = probes_df.withColumn(
            f"cube_{axis}",
            _explode_range(
                f"greatest({first}, {block_start})", f"least({last}, {block_end} - 1)"
            ),
        )
    return probes_df.join(targets_df.hint("merge"), ["task", *_CUBE, "piece"]).drop(
        "task", *salted_keys[1:]
    )


def _candidates(
    df: DataFrame, other_df: DataFrame, sized_source: Sized, max_distance: str
) -> DataFrame:
    """Return a superset of the pairs at most ``max_distance`` apart on every axis. Each row probes about eight cubes."""
    max_distance = f"({max_distance} + {CHORD_TOLERANCE})"
    cube_ranges = {
        axis: [
            f"floor(({axis} {sign} {max_distance}) / (2 * {max_distance}))"
            for sign in "-+"
        ]
        for axis in AXES
    }
    cube_columns = {
        f"cube_{axis}": expr(f"floor({axis} / (2 * {max_distance}))") for axis in AXES
    }
    targets_df = _with_other_prefix(other_df.withColumns(cube_columns), *_CUBE)
    if not (
        sized_targets := sized_source.like(targets_df, extra_columns=len(cube_columns))
    ).is_small:
        return _join_in_blocks(df, targets_df, cube_ranges, sized_source.count)
    probes_df = repartition_for_parallelism(df, df.columns)
    for axis, cube_range in cube_ranges.items():
        probes_df = probes_df.withColumn(f"cube_{axis}", _explode_range(*cube_range))
    return probes_df.join(sized_targets.join_side(), _CUBE)


def neighbours(df: DataFrame, indexed_points: Sized, among: str = "true") -> DataFrame:
    """Join the grid-indexed ``df`` to the rows of ``indexed_points`` that satisfy ``among`` and lie within the radius.

    The neighbour's columns are prefixed with ``other_``, and ``distance_km`` is added.
    """
    pairs_df = _candidates(
        df, indexed_points.rows.where(among), indexed_points, "chord"
    )
    return pairs_df.where(_are_neighbours()).withColumn(
        "distance_km", _pair_distance_km()
    )


def find_stop_pairs(stops: DataFrame, radius_km: float = WALKING_KM) -> DataFrame:
    """Return every pair of distinct stop ids within the radius, with the minimum distance between their positions."""
    positions_df = (
        filter_valid_points(stops)
        .where("naptan_id IS NOT NULL")
        .select("naptan_id", *COORDINATE_COLUMNS)
        .distinct()
    )
    indexed_points = checkpoint_with_size(
        with_grid_cell(positions_df, lit(radius_km)).drop("cell")
    )
    pairs_df = neighbours(indexed_points.rows, indexed_points).where(
        "naptan_id < other_naptan_id"
    )
    by_pair = pairs_df.groupBy(
        expr("naptan_id AS stop_a"), expr("other_naptan_id AS stop_b")
    )
    return by_pair.agg(F.min("distance_km").alias("distance_km"))


def _summarize_subcells(members: DataFrame, depth: int) -> DataFrame:
    """Halve cells ``depth`` times per axis and return each subcell's row count, bounding box and one sample position."""
    subcells_df = members.withColumns(
        {"part": _cell_key(depth), "whole": _cell_key(max(depth - 1, 0))}
    )
    summary_df = subcells_df.groupBy(
        "layer", "radius_km", "chord", "cell", "whole", "part"
    ).agg(
        expr("count(*) AS members"),
        expr("min(struct(latitude, longitude)) AS sample"),
        *bounding_box_aggregates(),
    )
    return summary_df.select("*", "sample.*").drop("sample")


def _filter_neighbouring_pairs(
    pairs_df: DataFrame, members: DataFrame, indexed_points: Sized, depth: int
) -> DataFrame:
    """Return the cell links for the pairs of small subcells that have at least one pair of neighbouring members."""
    positions_df = indexed_points.join_side(
        members.select(_cell_key(depth).alias("part"), *COORDINATE_COLUMNS, *AXES)
    )
    left_df = pairs_df.withColumnRenamed("other_part", "facing").join(
        positions_df, "part"
    )
    join_condition = expr("facing = other_part") & _are_neighbours()
    return left_df.join(
        _with_other_prefix(positions_df), join_condition, "left_semi"
    ).select(*_LINK)


def _split_subcells(
    pairs_df: DataFrame, members: DataFrame, indexed_points: Sized, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Halve the subcells of unresolved pairs along each axis. Return their members and the pairs of child subcells."""
    parent_pairs_df = pairs_df.selectExpr("part AS whole", "other_part AS other_whole")
    parent_keys_df = indexed_points.join_side(
        parent_pairs_df.selectExpr(
            "explode(array(whole, other_whole)) AS whole"
        ).distinct()
    )
    members = checkpoint_rows(
        members.join(parent_keys_df, _cell_key(depth) == col("whole"), "left_semi")
    )
    children_df = checkpoint_with_size(
        _summarize_subcells(members, depth + 1)
    ).join_side()
    return members, repartition_for_parallelism(
        parent_pairs_df, parent_pairs_df.columns
    ).join(children_df, "whole").join(_with_other_prefix(children_df), "other_whole")


def find_linked_cells(
    indexed_points: Sized, among: str = "true", max_tests: int = MAX_CELL_PAIR_TESTS
) -> DataFrame:
    """Return the (cell, other_cell) pairs that contain two neighbouring rows which satisfy ``among``.

    Rows are transitively connected through neighbours exactly when their cells are connected through these links, and
    a cell has a bounded number of links however dense it is (Gan and Tao, 2015). Most pairs are resolved by their
    bounding boxes or by one sample point each. Of the rest, small ones are compared pairwise and dense ones are split.
    """
    members = indexed_points.rows.where(among)
    cells = checkpoint_with_size(
        _summarize_subcells(members, 0).withColumns(
            {axis: col(f"low_{axis}") for axis in AXES}
        )
    )
    pairs_df = _candidates(
        cells.rows, cells.rows, cells, f"chord * {1 + _CELL_SIDE}D"
    ).where("cell < other_cell")
    links_df = None
    for depth in range(_MAX_SPLITS + 1):
        is_small = expr(
            f"double(members) * other_members <= {max_tests} OR {depth == _MAX_SPLITS}"
        )
        state = (
            when(_pair_distance_km() <= col("radius_km"), "linked")
            .when(is_small, "small")
            .otherwise("crowded")
        )
        nearby_df = pairs_df.where(f"{_BOX_GAP} <= chord + {CHORD_TOLERANCE}")
        nearby_df = checkpoint_rows(
            nearby_df.select(
                *_LINK, "radius_km", "chord", "part", "other_part", state.alias("state")
            )
        )
        new_links_df = nearby_df.where("state = 'linked'").select(*_LINK)
        new_links_df = new_links_df.union(
            _filter_neighbouring_pairs(
                nearby_df.where("state = 'small'"), members, indexed_points, depth
            )
        )
        links_df = new_links_df if links_df is None else links_df.union(new_links_df)
        dense_pairs_df = nearby_df.where("state = 'crowded'")
        if dense_pairs_df.isEmpty():
            break
        links_df = checkpoint_rows(links_df.distinct())
        members, pairs_df = _split_subcells(
            dense_pairs_df.join(links_df, _LINK, "left_anti"),
            members,
            indexed_points,
            depth,
        )
    return links_df.distinct()
