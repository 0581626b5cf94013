"""Great-circle distance on a sphere, as a built-in column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
EARTH_RADIUS_KM = 6371.0


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Distance between two positions in degrees, in the unit of ``radius``."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
