"""Geospatial column expressions using a spherical Earth model.

Grids use 3D Cartesian coordinates rather than degrees, so the antimeridian and the poles need no
special handling. A chord is never longer than its great-circle arc, so a bounding box for a given
radius contains every point within that surface distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
# Distance tolerance between independently recorded positions of the same place.
SAME_PLACE_KM = 0.5


def coordinates_in_range(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are in range. False for null and NaN."""
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False))


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether a position is in range and isn't (0, 0), the placeholder for unknown."""
    is_placeholder = (as_column(latitude) == 0) & (as_column(longitude) == 0)
    return coordinates_in_range(latitude, longitude) & ~is_placeholder


def position_struct(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return F.struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two ``position_struct`` values; exactly 0 if equal."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.least(
        F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2), F.lit(1.0)
    )
    return F.when(
        start.isNotNull() & end.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(half_chord)
    )


def to_cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Sequence[Column]:
    """Return Z-order (Morton) sort keys, which approximately preserve spatial locality.

    The first key has centimetre-scale resolution, and the second resolves smaller differences.
    """
    scale = 2**31
    scaled_coords = [
        (as_column(degrees) + 180) / 512 * scale for degrees in (latitude, longitude)
    ]
    coarse = [F.floor(coord) for coord in scaled_coords]
    fine = [F.floor(coord % 1 * scale) for coord in scaled_coords]
    return [
        _spread_bits(lat_index) * 2 + _spread_bits(lon_index)
        for lat_index, lon_index in (coarse, fine)
    ]


def _spread_bits(value: Column) -> Column:
    """Interleave the value's bits with zeros by parsing its binary digits as base 4."""
    return F.conv(F.bin(value), 4, 10).cast("long")
