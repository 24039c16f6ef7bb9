"""Grid geometry over the city: bounding box, cell ids, cell centres and trip features.

The city is cut into 250 columns and 400 rows of cells, 0.0014 degrees of
longitude wide and 0.00125 degrees of latitude high, numbered from the
north-west corner.  All functions return Column expressions so that Catalyst
keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A rectangular grid of cells over a bounding box (defaults: New York City)."""

    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    cell_width: float = 0.0014
    cell_height: float = 0.00125
    columns: int = 250


NYC = Grid()
# Rows of cells from the north edge down.
ROWS = 400
# Length of a degree of latitude, and of a degree of longitude at the equator.
KM_PER_DEGREE = 110.25


def _double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def in_box(lon: Column | str, lat: Column | str, grid: Grid = NYC) -> Column:
    """True when the point lies inside the box, bounds included.

    Float coordinates are widened to double before the comparison, so the float
    nearest a bound may fall outside.  NaN compares false and 0.0 lies outside.
    """
    lon_d, lat_d = _double(lon), _double(lat)
    return (
        lon_d.between(grid.west, grid.east)
        & lat_d.between(grid.south, grid.north)
        & ~F.isnan(lon_d)
        & ~F.isnan(lat_d)
    )


def ride_in_box(grid: Grid = NYC) -> Column:
    """Box test on both ends of a ride row (start and end coordinates)."""
    return in_box("start_lon", "start_lat", grid) & in_box("end_lon", "end_lat", grid)


def cell_x(lon: Column | str, grid: Grid = NYC) -> Column:
    """Grid column of a longitude: floor((-west - abs(lon)) / cell_width), unclamped."""
    return F.floor((F.lit(-grid.west) - F.abs(_double(lon))) / F.lit(grid.cell_width))


def cell_y(lat: Column | str, grid: Grid = NYC) -> Column:
    """Grid row of a latitude: floor((north - lat) / cell_height), unclamped."""
    return F.floor((F.lit(grid.north) - _double(lat)) / F.lit(grid.cell_height))


def cell_id_of(x: Column, y: Column, grid: Grid = NYC) -> Column:
    """Cell number x + columns * y as INT (null when it does not fit)."""
    return F.try_add(x, F.try_multiply(F.lit(grid.columns).cast("bigint"), y)).try_cast("int")


def cell_id(lon: Column | str, lat: Column | str, grid: Grid = NYC) -> Column:
    """Cell number of a point; null when either coordinate is NaN."""
    lon_d, lat_d = _double(lon), _double(lat)
    return F.when(
        ~F.isnan(lon_d) & ~F.isnan(lat_d), cell_id_of(cell_x(lon_d, grid), cell_y(lat_d, grid), grid)
    )


def center_lon_of_x(x: Column, grid: Grid = NYC) -> Column:
    """FLOAT longitude of the centre of grid column x."""
    return (-(F.lit(-grid.west) - x * F.lit(grid.cell_width) - F.lit(grid.cell_width / 2))).cast("float")


def center_lat_of_y(y: Column, grid: Grid = NYC) -> Column:
    """FLOAT latitude of the centre of grid row y."""
    return (F.lit(grid.north) - y * F.lit(grid.cell_height) - F.lit(grid.cell_height / 2)).cast("float")


def center_lon(cell: Column | str, grid: Grid = NYC) -> Column:
    """FLOAT longitude of a cell's centre, recovering the column as cell % columns."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return center_lon_of_x(c % F.lit(grid.columns), grid)


def center_lat(cell: Column | str, grid: Grid = NYC) -> Column:
    """FLOAT latitude of a cell's centre, recovering the row as cell div columns."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return center_lat_of_y(int_div(c, grid.columns), grid)


def int_div(c: Column, d: int) -> Column:
    """Integer division truncating toward zero (the remainder keeps the dividend's sign)."""
    c = c.cast("long")
    return ((c - c % F.lit(d)) / F.lit(d)).cast("long")


def event_point(at: str = "event") -> tuple[Column, Column]:
    """(lon, lat) of a ride row: the event's own end, the pickup or the drop-off.

    ``at="event"`` takes the start point for START rows and the end point for
    END rows; ``"start"`` and ``"end"`` always take that point.
    """
    if at == "event":
        start = F.col("is_start")
        return (
            F.when(start, F.col("start_lon")).otherwise(F.col("end_lon")),
            F.when(start, F.col("start_lat")).otherwise(F.col("end_lat")),
        )
    if at == "start":
        return F.col("start_lon"), F.col("start_lat")
    if at == "end":
        return F.col("end_lon"), F.col("end_lat")
    raise ValueError(f"unknown point {at!r}; use event, start or end")


def event_time() -> Column:
    """Event time of a ride row: start_time for START, end_time for END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def trip_distance() -> Column:
    """Straight-line trip length in km: 110.25 * sqrt(a^2 + b^2).

    a is the float latitude difference; b the float longitude difference times
    cos(end_lat), where the degree value is handed to cos as radians.
    """
    a = (F.col("start_lat") - F.col("end_lat")).cast("double")
    b = (F.col("start_lon") - F.col("end_lon")).cast("double") * F.cos(F.col("end_lat").cast("double"))
    return F.lit(110.25) * F.sqrt(a * a + b * b)


def trip_direction() -> Column:
    """Compass direction 0..359: trunc(degrees(atan2(a, b))) + 179 with a, b as in trip_distance."""
    a = (F.col("start_lat") - F.col("end_lat")).cast("double")
    b = (F.col("start_lon") - F.col("end_lon")).cast("double") * F.cos(F.col("end_lat").cast("double"))
    return F.degrees(F.atan2(a, b)).cast("int") + F.lit(179)


def direction_bucket(direction: Column) -> Column:
    """One of eight 45-degree buckets, dividing with truncation toward zero."""
    return int_div(direction, 45).cast("int")


def trip_minutes() -> Column:
    """Ride duration in minutes from millisecond timestamps."""
    return (F.unix_millis(F.col("end_time")) - F.unix_millis(F.col("start_time"))) / F.lit(60000.0)


def true_offset(start: str, end: str) -> tuple[Column, Column]:
    """Degrees north and east from one (longitude, latitude) struct column to another, anywhere on earth.

    Degrees of longitude shrink with the cosine of the later point's latitude.
    """
    north = F.col(f"{end}.latitude") - F.col(f"{start}.latitude")
    return north, (F.col(f"{end}.longitude") - F.col(f"{start}.longitude")) * F.cos(F.radians(f"{end}.latitude"))


def heading(start: str, end: str) -> Column:
    """Degrees clockwise from east, from 0 to below 360; null when the points coincide."""
    north, east = true_offset(start, end)
    degrees = F.pmod(F.degrees(F.atan2(-north, east)), F.lit(360.0))
    return F.when((north != 0) | (east != 0), F.when(degrees < 360, degrees).otherwise(0.0))
