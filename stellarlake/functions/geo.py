"""Geographic expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellarlake.constants import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quadrant(lat, lon) -> Column:
    """``N``/``S`` then ``E``/``W``; zero counts as north and east. NULL if either is NULL."""
    lat, lon = _col(lat), _col(lon)
    return F.concat(F.when(lat >= 0, "N").when(lat < 0, "S"),
                    F.when(lon >= 0, "E").when(lon < 0, "W"))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees, on a sphere."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
