"""Spherical geometry as Spark column expressions.

Everything here stays inside Catalyst: no Python runs per row, so the
expressions compile into whole-stage code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km, the sphere all distances are measured on.
EARTH_RADIUS_KM = 6371.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _sq(x: Column) -> Column:
    return x * x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``2R * asin(sqrt(a))`` with ``a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)``.
    Rounding can push ``a`` a hair above 1 for antipodal points, which would
    make ``asin`` return NaN, so ``a`` is capped at 1. NULL in, NULL out.
    """
    p1, l1 = F.radians(_c(lat1)), F.radians(_c(lon1))
    p2, l2 = F.radians(_c(lat2)), F.radians(_c(lon2))
    a = _sq(F.sin((p2 - p1) / 2)) + F.cos(p1) * F.cos(p2) * _sq(F.sin((l2 - l1) / 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_xyz_km(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates of a point, in km.

    The straight-line (chord) distance between two such points is never
    longer than their great-circle distance, which lets a 3-D grid of cells
    of side ``r`` find every pair within ``r`` km among 27 neighbouring
    cells, with no special case at the poles or the antimeridian.
    """
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
