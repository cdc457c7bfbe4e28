"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.text import plain_number_text

EARTH_RADIUS_M = 6371000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def shortest_number_text(x) -> Column:
    """Number as shortest decimal text: ``4.9`` stays ``4.9``, ``52.0`` becomes ``52``."""
    s = plain_number_text(x)
    return F.regexp_replace(s, r"\.0$", "")


def geojson_to_wkt(geom_type, coordinates) -> Column:
    """``Type(x y,x y,...)`` for a flat list of points such as a LineString."""
    pts = F.transform(_c(coordinates),
                      lambda p: F.array_join(F.transform(p, shortest_number_text), " "))
    return F.concat(_c(geom_type), F.lit("("), F.array_join(pts, ","), F.lit(")"))
