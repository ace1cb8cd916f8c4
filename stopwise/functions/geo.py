"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0088
COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ("x", "y", "z")

# Floating-point tolerance (6 micrometres) for chord distance checks, which are only used to prune candidates.
CHORD_TOLERANCE = 1e-12


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. NaN yields false and null yields null."""
    return expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def is_invalid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return the null-safe negation of :func:`is_valid_position`, matching exactly the rows it filters out."""
    return ~is_valid_position(latitude, longitude).eqNullSafe(True)


def distance_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the great-circle distance with the haversine formula. Returns null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2) + cos(radians({latitude_a}))"
        f" * cos(radians({latitude_b})) * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(IF({haversine} > 1, 1D, {haversine})))"
    )


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert a position to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": expr(f"cos(radians({latitude})) * cos(radians({longitude}))"),
        "y": expr(f"cos(radians({latitude})) * sin(radians({longitude}))"),
        "z": expr(f"sin(radians({latitude}))"),
    }


def chord(arc_km: str) -> Column:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return expr(f"2 * sin(least(({arc_km}) / {2 * EARTH_RADIUS_KM}D, pi() / 2))")


def vector_norm_sql(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm, substituting each axis for ``{axis}`` in ``component_template``."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis=axis)}, 2)' for axis in AXES)})"


def bounding_box_aggregates() -> list[Column]:
    """Return the aggregates low_x through high_z that define the bounding box of a group's unit vectors."""
    agg_by_bound = {"low": "min", "high": "max"}
    return [
        expr(f"{agg}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound, agg in agg_by_bound.items()
    ]


def mean_coordinate(coordinate: str) -> Column:
    """Average a coordinate, exactly if all values are equal, so identical points are at distance 0 from their centroid."""
    return expr(
        f"IF(min({coordinate}) = max({coordinate}), min({coordinate}), avg({coordinate}))"
    )


def z_order(row: str, column: str) -> Column:
    """Compute the Z-order (Morton) code of two 31-bit grid coordinates. Nearby cells tend to get nearby codes.

    Parsing binary digits as base 4 inserts a zero before each bit, which lets the two values be interleaved.
    """
    return expr(
        f"2 * bigint(conv(bin({row}), 4, 10)) + bigint(conv(bin({column}), 4, 10))"
    )


def map_tile_columns(
    zoom: str, latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return the tile_x and tile_y columns of the Web Mercator tile containing a position."""
    tiles_per_axis = f"shiftleft(1L, {zoom})"
    northing = f"ln(tan(radians({latitude})) + sec(radians({latitude})))"
    return {
        "tile_x": expr(
            f"least(floor({tiles_per_axis} * ({longitude} + 180) / 360), {tiles_per_axis} - 1)"
        ),
        "tile_y": expr(
            f"least(floor({tiles_per_axis} * (1 - {northing} / pi()) / 2), {tiles_per_axis} - 1)"
        ),
    }
