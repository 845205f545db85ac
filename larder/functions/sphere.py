"""Geometry on a spherical Earth, in degrees and metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from larder.functions.numbers import rounded_sort_key

EARTH_RADIUS_M = 6_378_140.0


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and within range. The result is never null."""
    return expr(
        f"coalesce({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180, false)"
    )


def distance_m(
    latitude: str = "latitude",
    longitude: str = "longitude",
    other_latitude: str = "other_latitude",
    other_longitude: str = "other_longitude",
) -> Column:
    """Compute the haversine great-circle distance; exactly 0 for equal coordinates. Inputs must be non-null."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({other_latitude}))"
        f" * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return expr(f"{2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D, {haversine})))")


def to_millimetres(metres: Column | str = "distance_m") -> Column:
    """Round a distance to whole millimetres, the precision at which distances are compared."""
    return rounded_sort_key(metres, 3)


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`, which avoids special cases at the poles and the antimeridian."""
    radius = f"{EARTH_RADIUS_M}D"
    return {
        "x": expr(f"{radius} * cos(radians({latitude})) * cos(radians({longitude}))"),
        "y": expr(f"{radius} * cos(radians({latitude})) * sin(radians({longitude}))"),
        "z": expr(f"{radius} * sin(radians({latitude}))"),
    }


def z_order(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Compute the point's Z-order (Morton) code, which approximately preserves spatial locality."""
    normalized_coords = f"({latitude} + 90) / 180", f"({longitude} + 180) / 360"
    # Parsing binary digits as base 4 inserts a zero bit between them, so the two coordinates can be interleaved.
    lat_bits, lon_bits = (
        f"bigint(conv(bin(bigint({coord} * {2**30 - 1})), 4, 10))"
        for coord in normalized_coords
    )
    return expr(f"2 * {lon_bits} + {lat_bits}")


def arc_to_chord_m(arc_m: float) -> float:
    """Convert the great-circle distance `arc_m` to the straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
