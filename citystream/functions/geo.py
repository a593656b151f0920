"""City grid geometry as native column expressions.

The city is covered by a grid of 250 columns by 400 rows laid over a
longitude/latitude box, numbered from its north-west corner. All arithmetic
is on doubles (float coordinates are widened first); NaN and null points are
outside the box and have no cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A regular grid over a longitude/latitude box."""

    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    cell_lon: float = 0.0014
    cell_lat: float = 0.00125
    columns: int = 250
    rows: int = 400


# The city box and its grid: lon [-74.05, -73.7], lat [40.5, 41.0], cells of
# 0.0014 by 0.00125 degrees, 250 columns by 400 rows.
CITY_GRID = Grid()

# Flat-earth kilometres per degree used for near-point distances.
KM_PER_DEGREE = 110.25


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def in_box(lon: Column | str, lat: Column | str, grid: Grid = CITY_GRID) -> Column:
    """True when the point lies inside the box, edges included; NaN is outside, null gives null."""
    x, y = _dbl(lon), _dbl(lat)
    # Plain comparisons first, so that a filter on the box reaches the scan;
    # a null point makes the whole condition null, which filters treat as false.
    return (
        (x >= grid.west) & (x <= grid.east)
        & (y >= grid.south) & (y <= grid.north)
        & ~F.isnan(x) & ~F.isnan(y)
    )


def cell_x(lon: Column | str, grid: Grid = CITY_GRID) -> Column:
    """Column index of an in-box longitude; the east edge belongs to the last column."""
    x = F.floor((_dbl(lon) - F.lit(grid.west)) / F.lit(grid.cell_lon)).cast("int")
    return F.least(x, F.lit(grid.columns - 1))


def cell_y(lat: Column | str, grid: Grid = CITY_GRID) -> Column:
    """Row index of an in-box latitude, from the north; the south edge belongs to the last row."""
    y = F.floor((F.lit(grid.north) - _dbl(lat)) / F.lit(grid.cell_lat)).cast("int")
    return F.least(y, F.lit(grid.rows - 1))


def cell_id(lon: Column | str, lat: Column | str, grid: Grid = CITY_GRID) -> Column:
    """Cell number ``x + columns * y`` of a point, null outside the box."""
    return F.when(in_box(lon, lat, grid), cell_x(lon, grid) + F.lit(grid.columns) * cell_y(lat, grid))


def cell_centre_lon(cell: Column, grid: Grid = CITY_GRID) -> Column:
    return F.lit(grid.west) + (F.pmod(cell, F.lit(grid.columns)) + F.lit(0.5)) * F.lit(grid.cell_lon)


def cell_centre_lat(cell: Column, grid: Grid = CITY_GRID) -> Column:
    return F.lit(grid.north) - (F.floor(cell / F.lit(grid.columns)) + F.lit(0.5)) * F.lit(grid.cell_lat)


def flat_distance_km(lon: Column | str, lat: Column | str, lon0: float, lat0: float) -> Column:
    """Flat-earth distance from (lon0, lat0), shrinking longitude by cos(latitude)."""
    x, y = _dbl(lon), _dbl(lat)
    dlat = y - F.lit(lat0)
    dlon = (x - F.lit(lon0)) * F.cos(F.radians(y))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def heading_degrees(
    start_lon: Column | str, start_lat: Column | str, end_lon: Column | str, end_lat: Column | str
) -> Column:
    """Whole-degree compass heading from start to end: 0 east, 90 south, 180 west, 270 north."""
    dlon = _dbl(end_lon) - _dbl(start_lon)
    dlat = _dbl(end_lat) - _dbl(start_lat)
    angle = F.degrees(F.atan2(-dlat, dlon * F.cos(F.radians(_dbl(start_lat)))))
    return F.pmod(F.floor(angle), F.lit(360)).cast("int")


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor(n / d) for integers with d > 0."""
    return ((n - F.pmod(n, d)) / d).cast("long")


def _ceil_div(n: Column, d: Column) -> Column:
    """Exact ceil(n / d) for integers with d > 0."""
    return -_floor_div(-n, d)


def route_cells(x0: Column, y0: Column, x1: Column, y1: Column, columns: int = 250) -> Column:
    """Array of the cell ids whose open square the centre-to-centre segment crosses.

    Works column by column: within column ``x`` the segment's latitude span
    is an interval whose ends are rationals with denominator ``2 * |dx|``;
    the rows whose open span meets it are ``floor(lo) .. ceil(hi) - 1``.
    Everything is integer arithmetic, so no cell is gained or lost to
    rounding, and a segment that only touches a corner or an edge does not
    count that cell.
    """
    dx = x1 - x0
    dy = y1 - y0
    xs = F.sequence(F.least(x0, x1), F.greatest(x0, x1))

    def column_cells(x: Column) -> Column:
        # Twice the x-extent of the segment inside column x, clipped to its ends.
        two_l = F.greatest(F.lit(2) * x, F.lit(2) * F.least(x0, x1) + F.lit(1))
        two_r = F.least(F.lit(2) * x + F.lit(2), F.lit(2) * F.greatest(x0, x1) + F.lit(1))
        den = F.greatest(F.lit(2) * F.abs(dx), F.lit(1))
        sgn = F.signum(dx).cast("long")

        # Latitude (row units) at X = two_x / 2 is num / den with this numerator.
        def num(two_x: Column) -> Column:
            return sgn * ((F.lit(2) * y0 + F.lit(1)) * dx + (two_x - F.lit(2) * x0 - F.lit(1)) * dy)

        lo = F.least(num(two_l), num(two_r))
        hi = F.greatest(num(two_l), num(two_r))
        rows_sloped = F.sequence(_floor_div(lo, den), _ceil_div(hi, den) - F.lit(1))
        rows = F.when(dx == 0, F.sequence(F.least(y0, y1).cast("long"), F.greatest(y0, y1).cast("long"))) \
            .when(dy == 0, F.array(y0.cast("long"))) \
            .otherwise(rows_sloped)
        return F.transform(rows, lambda y: (y * F.lit(columns) + x).cast("int"))

    return F.flatten(F.transform(xs, column_cells))
