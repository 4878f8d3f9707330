"""Location points recorded as ``POINT (longitude latitude)`` text."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT = rf"^POINT \(({_NUMBER}) ({_NUMBER})\)\z"


def usable_point(text: Column) -> Column:
    """Whether the text is a well-formed point with two decimal numbers."""
    return F.coalesce(text.rlike(_POINT), F.lit(False))


def point_lon(text: Column) -> Column:
    return F.when(usable_point(text), F.regexp_extract(text, _POINT, 1).cast("double"))


def point_lat(text: Column) -> Column:
    return F.when(usable_point(text), F.regexp_extract(text, _POINT, 2).cast("double"))


def haversine_term(
    phi1: Column, lmb1: Column, cos_phi1: Column, phi2: Column, lmb2: Column, cos_phi2: Column
) -> Column:
    """The haversine of the central angle, from radians and the latitudes' cosines.

    It grows with distance, so nearest points can be found by comparing it
    without taking the arc sine.
    """
    return F.pow(F.sin((phi2 - phi1) / 2), 2) + cos_phi1 * cos_phi2 * F.pow(F.sin((lmb2 - lmb1) / 2), 2)


def term_to_km(h: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km from the haversine term (NULL stays NULL).

    The term is clamped to [0, 1] against rounding; ``greatest`` and ``least``
    skip NULLs, hence the explicit guard.
    """
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), h))
    return F.when(h.isNotNull(), F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped)))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km, inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    return term_to_km(haversine_term(p1, F.radians(lon1), F.cos(p1), p2, F.radians(lon2), F.cos(p2)))


__all__ = ["usable_point", "point_lon", "point_lat", "great_circle_km", "haversine_term", "term_to_km"]
