"""Map projection, grids and distances for rows with ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The WGS 84 equatorial radius, which Web Mercator uses as its sphere radius.
EARTH_RADIUS_M = 6378137.0
EARTH_RADIUS_KM = EARTH_RADIUS_M / 1000


def _isometric_latitude(latitude: str) -> str:
    return f"ln(tan(pi() / 4 + radians(`{latitude}`) / 2))"


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return F.expr(f"abs(`{latitude}`) <= 90 AND abs(`{longitude}`) <= 180")


def mercator_x(longitude: str = "longitude") -> Column:
    """Return the Web Mercator easting in meters. Longitudes are not wrapped."""
    return F.expr(f"{EARTH_RADIUS_M}D * radians(`{longitude}`)")


def mercator_y(latitude: str = "latitude") -> Column:
    """Return the Web Mercator northing in meters.

    The result is exactly 0 on the equator and null at or beyond the poles.
    """
    return F.expr(f"""CASE WHEN `{latitude}` = 0 THEN 0D
                 WHEN abs(`{latitude}`) < 90
                 THEN {EARTH_RADIUS_M}D * {_isometric_latitude(latitude)} END""")


def legacy_mercator_y(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return the legacy chart northing: too small by a factor of 180/pi, and 0 at longitude 0."""
    scale = F.expr(f"if(`{longitude}` = 0, 0D, pi() / 180)")
    # Adding zero normalizes -0.0 to 0.0 for southern points on the prime meridian.
    return mercator_y(latitude) * scale + 0.0


def map_tile(zoom: int) -> dict[str, Column]:
    """Return the point's map tile as ``tile_x`` and ``tile_y``, indexed from the north-west."""
    tiles_per_side = 2**zoom
    x_expr = f"{tiles_per_side} * (longitude + 180) / 360"
    y_expr = f"{tiles_per_side} * (1 - {_isometric_latitude('latitude')} / pi()) / 2"
    return {
        "tile_x": F.expr(f"int(least(floor({x_expr}), {tiles_per_side - 1}))"),
        "tile_y": F.expr(f"int(least(floor({y_expr}), {tiles_per_side - 1}))"),
    }


def degree_cell() -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon`` on a one-degree grid (at most 181 x 361 cells)."""
    return {
        "cell_lat": F.expr("try_cast(floor(latitude) AS int)"),
        "cell_lon": F.expr("try_cast(floor(longitude) AS int)"),
    }


def fine_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return ``grid_row`` and ``grid_col`` on a grid finer than one degree."""
    return {
        "grid_row": F.expr(f"try_cast(floor({cells_per_degree} * latitude) AS int)"),
        "grid_col": F.expr(f"try_cast(floor({cells_per_degree} * longitude) AS int)"),
    }


def five_degree_block() -> dict[str, Column]:
    """Return ``block_lat`` and ``block_lon`` on a five-degree grid (at most 37 x 73 blocks)."""
    return {
        "block_lat": F.expr("try_cast(floor(latitude / 5) AS int)"),
        "block_lon": F.expr("try_cast(floor(longitude / 5) AS int)"),
    }


def sphere_point(radius: float = EARTH_RADIUS_KM) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z``.

    Chord length increases monotonically with great-circle distance, so spatial searches need no
    per-pair trigonometry and no special handling at the poles or the antimeridian.
    """
    return {
        "x": F.expr(f"{radius}D * cos(radians(latitude)) * cos(radians(longitude))"),
        "y": F.expr(f"{radius}D * cos(radians(latitude)) * sin(radians(longitude))"),
        "z": F.expr(f"{radius}D * sin(radians(latitude))"),
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(squared_chord: str) -> Column:
    """Convert a column of squared chord lengths (km^2) to great-circle distances in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.expr(
        f"{diameter}D * asin(least(sqrt(`{squared_chord}`) / {diameter}D, 1D))"
    )
