"""Geographic column expressions for the city grid, as native Spark expressions.

All arithmetic runs in double on the stored float values. A null or NaN coordinate yields a null
cell, angle or flag of "outside", never an error, so the expressions are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City bounding box (degrees), bounds included.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0

# Grid: cells of 0.0014 degrees of longitude by 0.00125 degrees of latitude, counted east from
# longitude 74.05 W and south from latitude 41 N, 250 cells per grid row.
GRID_LON_ORIGIN = 74.05
GRID_LAT_ORIGIN = 41.0
CELL_WIDTH = 0.0014
CELL_HEIGHT = 0.00125
CELLS_PER_ROW = 250

# Kilometres per degree in the flat-earth distance, and the sphere radius of the great-circle one.
KM_PER_DEGREE = 110.25
EARTH_RADIUS_KM = 6372.795


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _d(col) -> Column:
    return _c(col).cast("double")


def _finite(*cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(c).isNotNull() & ~F.isnan(_d(c))
    return cond


def in_box(lon, lat) -> Column:
    """True when the point lies inside the city box; null and NaN count as outside (never null)."""
    lo, la = _d(lon), _d(lat)
    inside = lo.between(LON_WEST, LON_EAST) & la.between(LAT_SOUTH, LAT_NORTH)
    return F.when(_finite(lon, lat), inside).otherwise(F.lit(False))


def grid_x(lon) -> Column:
    return F.floor((F.lit(GRID_LON_ORIGIN) - F.abs(_d(lon))) / CELL_WIDTH)


def grid_y(lat) -> Column:
    return F.floor((F.lit(GRID_LAT_ORIGIN) - _d(lat)) / CELL_HEIGHT)


def cell_id(lon, lat) -> Column:
    """Grid cell id `x + 250 * y` of a point, with no bounds check; null for null or NaN input."""
    cell = grid_x(lon) + F.lit(CELLS_PER_ROW) * grid_y(lat)
    return F.when(_finite(lon, lat), cell.cast("int"))


def cell_centre_lon(cell) -> Column:
    x = _c(cell) % CELLS_PER_ROW
    return (-(F.lit(GRID_LON_ORIGIN) - (x.cast("double") + 0.5) * CELL_WIDTH)).cast("float")


def cell_centre_lat(cell) -> Column:
    y = (_c(cell) - (_c(cell) % CELLS_PER_ROW)) / CELLS_PER_ROW
    return (F.lit(GRID_LAT_ORIGIN) - (y.cast("double") + 0.5) * CELL_HEIGHT).cast("float")


def planar_km(lon1, lat1, lon2, lat2) -> Column:
    """Flat-earth distance in km. The model passes lat2's degree value to cos() as if it were
    radians, and results are defined by that formula; null input gives null and NaN gives NaN."""
    dlat = _d(lat1) - _d(lat2)
    dlon = (_d(lon1) - _d(lon2)) * F.cos(_d(lat2))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def direction_angle(lon_a, lat_a, lon_b, lat_b) -> Column:
    """Heading from point a to point b: trunc(degrees(atan2(dlat, dlon * cos(lat_a)))) + 179,
    in -1..359, with cos() taking lat_a's degrees as radians. Null for null or NaN input."""
    dlat = _d(lat_b) - _d(lat_a)
    dlon = (_d(lon_b) - _d(lon_a)) * F.cos(_d(lat_a))
    deg = F.degrees(F.atan2(dlat, dlon))
    return F.when(_finite(lon_a, lat_a, lon_b, lat_b), deg.cast("int") + F.lit(179))


def direction_sector(angle) -> Column:
    """45-degree sector of an angle, truncated toward zero (so -1 falls in sector 0)."""
    a = _c(angle)
    return F.when(a.isNotNull(), (a / F.lit(45)).cast("int"))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Spherical distance in km in the atan2 form on a sphere of radius 6372.795 km."""
    p1, p2 = F.radians(_d(lat1)), F.radians(_d(lat2))
    dl = F.radians(_d(lon2) - _d(lon1))
    y = F.sqrt(F.pow(F.cos(p2) * F.sin(dl), 2)
               + F.pow(F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl), 2))
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    return F.lit(EARTH_RADIUS_KM) * F.atan2(y, x)
