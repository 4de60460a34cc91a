"""Coordinate repair and map projection as plain column arithmetic.

The projection is the transverse Mercator of the WGS84 ellipsoid written
as the Krueger series in the third flattening n (Karney 2011, "Transverse
Mercator with an accuracy of a few nanometers"), carried to fourth order,
which is far below a millimetre inside a UTM zone. Everything stays a
built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from capsight.config import Box

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = WGS84_F / (2 - WGS84_F)
_RECT_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64 + _N ** 6 / 256)
# Krueger series coefficients alpha_1..alpha_4 for the forward projection.
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
)
_E2N = 2 * math.sqrt(_N) / (1 + _N)


def central_meridian(zone: int) -> float:
    return zone * 6.0 - 183.0


def utm_xy(lat: Column, lon: Column, zone: int = 44,
           max_lon_offset: float = 10.0) -> tuple[Column, Column]:
    """Easting and northing in metres of a WGS84 point in a northern UTM zone.

    Points more than ``max_lon_offset`` degrees from the central meridian, or
    with a missing or impossible latitude, give null.
    """
    lon0 = central_meridian(zone)
    ok = (F.abs(lon - F.lit(lon0)) <= F.lit(max_lon_offset)) & (F.abs(lat) < F.lit(90.0))
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(lon0))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E2N) * F.atanh(F.lit(_E2N) * sin_phi))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east = eta
    north = xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = F.lit(UTM_K0 * _RECT_A)
    x = F.when(ok, F.lit(UTM_FALSE_EASTING) + k * east)
    y = F.when(ok, k * north)
    return x, y


def swap_needed(lat: Column, lon: Column) -> Column:
    """True where the pair looks swapped (latitude holds the longitude).
    A comparison with a missing value counts as false."""
    return F.coalesce((lat > F.lit(70.0)) | (lon < F.lit(10.0)), F.lit(False))


def repaired(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(latitude, longitude, swapped) after undoing a swap, in one projection."""
    swap = swap_needed(lat, lon)
    return (F.when(swap, lon).otherwise(lat),
            F.when(swap, lat).otherwise(lon),
            swap)


def in_box(lat: Column, lon: Column, box: Box) -> Column:
    """Inclusive box test; a missing coordinate is outside."""
    return F.coalesce(lat.between(box.lat_min, box.lat_max)
                      & lon.between(box.lon_min, box.lon_max), F.lit(False))
