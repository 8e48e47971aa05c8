"""Great-circle distance as a native column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for every great-circle distance.
EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two points given in degrees.

    The haversine term is clamped to 1 before ``asin`` so rounding can never
    push it out of domain.  NULL in any input gives NULL (``least`` would
    otherwise turn a NULL term into 1, i.e. half the Earth's circumference).
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2
    half_dlmb = F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlmb), 2)
    dist = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    return F.when(h.isNotNull(), dist)
