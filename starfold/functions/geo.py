"""Great-circle distance on a sphere, as built-in column arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column | float, lon2: Column | float) -> Column:
    """Haversine distance in km from each row's point to another, fixed or in the same row.

    The longitude difference goes through sin(), so points either side of
    longitude 180 come out close, as they are.
    """
    p1, p2 = F.radians(lat1), _radians(lat2)
    dphi = p1 - p2
    dlmb = F.radians(lon1) - _radians(lon2)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _radians(degrees: Column | float) -> Column:
    return F.radians(degrees) if isinstance(degrees, Column) else F.lit(math.radians(degrees))


def latitude_band(lat: float, radius_km: float) -> tuple[float, float]:
    """Latitude bounds that contain every point within ``radius_km``.

    Used as a cheap pre-filter that Parquet statistics can push down, before
    the exact distance is computed.
    """
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM)
    return lat - dlat, lat + dlat
