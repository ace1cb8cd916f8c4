"""Colour expressions for the map, returned as arrays of 8-bit channels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# RGB values of the density colour ramp at 0, 0.5 and 1, and its alpha channel.
LOW_DENSITY_RGB = (0, 0, 255)
MID_DENSITY_RGB = (128, 128, 128)
HIGH_DENSITY_RGB = (255, 0, 0)
OPACITY = 180


def _interpolate_color_sql(
    start_rgb: tuple[int, ...], end_rgb: tuple[int, ...], fraction: str
) -> str:
    channels = (
        f"int({start} * (1 - ({fraction})) + {end} * ({fraction}))"
        for start, end in zip(start_rgb, end_rgb)
    )
    return f"array({', '.join(channels)}, {OPACITY})"


def density_color(level: str) -> Column:
    """Map a level in [0, 1] to RGBA on a blue-grey-red ramp. Channels are truncated to integers."""
    lower_half = _interpolate_color_sql(
        LOW_DENSITY_RGB, MID_DENSITY_RGB, f"2D * {level}"
    )
    upper_half = _interpolate_color_sql(
        MID_DENSITY_RGB, HIGH_DENSITY_RGB, f"2D * {level} - 1"
    )
    return expr(f"IF({level} < 0.5, {lower_half}, {upper_half})")


def name_color(name: str) -> Column:
    """Hash a name to a deterministic RGB colour. All null names map to the same colour."""
    name_hash = f"int(bigint(conv(left(md5(coalesce({name}, '')), 8), 16, 10)) % 255)"
    return expr(f"array({name_hash}, 3 * {name_hash} % 255, 7 * {name_hash} % 255)")
