"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EARTH_RADIUS_KM = 6371


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude`` and ``longitude`` in degrees.

    The result is null if any coordinate is missing.
    """
    lat1 = F.radians(origin["latitude"])
    lat2 = F.radians(destination["latitude"])
    delta_lon = F.radians(destination["longitude"] - origin["longitude"])
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin(delta_lon / 2) ** 2
    )
    return F.nanvl(2 * _EARTH_RADIUS_KM * F.asin(F.sqrt(haversine)), F.lit(None))
