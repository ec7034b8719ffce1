"""Geospatial helpers: coordinate validation, WKT formatting, distances and grid indexing."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tidystar.functions.text import quoted

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def in_range(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are non-null and within their valid ranges."""
    return expr(
        f"coalesce({quoted(latitude)} BETWEEN -90 AND 90 AND {quoted(longitude)} BETWEEN -180 AND 180, false)"
    )


def is_valid_point(latitude: str, longitude: str) -> Column:
    """Check that the point is in range and is not (0, 0), which sources use as a placeholder for missing locations."""
    return in_range(latitude, longitude) & expr(
        f"{quoted(latitude)} != 0 OR {quoted(longitude)} != 0"
    )


def point_wkt(latitude: str, longitude: str) -> Column:
    """Format a point as WKT ``POINT (longitude latitude)`` with six decimals, or null if it is not in range."""
    x, y = (f"cast({quoted(name)} AS decimal(9, 6))" for name in (longitude, latitude))
    return when(
        in_range(latitude, longitude), expr(f"concat('POINT (', {x}, ' ', {y}, ')')")
    )


def position(latitude: str, longitude: str) -> Column:
    """Convert a point to an Earth-centred Cartesian position, ``struct<x, y, z>`` in metres.

    Cartesian distances and grids need no special handling at the poles or the antimeridian.
    """
    lat = f"radians({quoted(latitude)})"
    lon = f"radians({quoted(longitude)})"
    return expr(
        f"named_struct('x', {EARTH_RADIUS_M} * cos({lat}) * cos({lon}),"
        f" 'y', {EARTH_RADIUS_M} * cos({lat}) * sin({lon}), 'z', {EARTH_RADIUS_M} * sin({lat}))"
    )


def _arc_distance_m(deltas: list[str]) -> Column:
    chord = "sqrt(" + " + ".join(f"pow({delta}, 2)" for delta in deltas) + ")"
    return expr(
        f"{2 * EARTH_RADIUS_M} * asin(least(1D, {chord} / {2 * EARTH_RADIUS_M}))"
    )


def distance_m(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance in metres between two position columns."""
    return _arc_distance_m([f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES])


def distance_to_box_m(point: str, box_min: str, box_max: str) -> Column:
    """Return a lower bound on the distance in metres from a position to any position in a bounding box."""
    return _arc_distance_m(
        [
            f"greatest(0D, {box_min}.{a} - {point}.{a}, {point}.{a} - {box_max}.{a})"
            for a in AXES
        ]
    )


def _cell_sql(point: str, cell_size_m: float, offsets: tuple[float, ...]) -> str:
    indexes = (
        f"floor(({point}.{axis} + {offset}D) / {cell_size_m}D)"
        for axis, offset in zip(AXES, offsets)
    )
    return f"xxhash64({', '.join(indexes)})"


def grid_cell(point: str, cell_size_m: float) -> Column:
    """Return the id of the cubic grid cell, with edge length ``cell_size_m``, that contains a position."""
    return expr(_cell_sql(point, cell_size_m, (0, 0, 0)))


def cells_within(point: str, cell_size_m: float, radius_m: float) -> Column:
    """Return the ids of the grid cells (at most eight) that cover all points within ``radius_m`` of a position."""
    if 2 * radius_m > cell_size_m:
        raise ValueError("the reach may be at most half a cell's edge")
    corner_cells = (
        _cell_sql(point, cell_size_m, offsets)
        for offsets in product((-radius_m, radius_m), repeat=3)
    )
    return expr(f"array_distinct(array({', '.join(corner_cells)}))")
