"""Distances between positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in nautical miles.
EARTH_RADIUS_NM = 3440.065


def wrap_dlon(dlon: Column) -> Column:
    """Longitude difference folded across the date line."""
    return F.when(F.abs(dlon) > 180, dlon - 360 * F.signum(dlon)).otherwise(dlon)


def planar_jump_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Flat-earth jump between two fixes: 60 nm per degree on both axes."""
    dlat = lat2 - lat1
    dlon = wrap_dlon(lon2 - lon1)
    return F.sqrt((dlat * 60) ** 2 + (dlon * 60) ** 2)


def haversine_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles, null where a position is not finite."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.when(~F.isnan(a), 2 * EARTH_RADIUS_NM * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
