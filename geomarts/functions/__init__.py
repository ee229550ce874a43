"""Column-level functions: geometry, ids, text, time and sort keys."""

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz_km
from geomarts.functions.ids import ACTOR_FIELDS, actor_id, parse_bigint
from geomarts.functions.text import parse_decimal_comma
from geomarts.functions.time import (
    as_of_literal,
    calendar_month,
    calendar_year,
    iso_week,
    iso_week_year,
    local_time,
)

__all__ = [
    "ACTOR_FIELDS",
    "EARTH_RADIUS_KM",
    "actor_id",
    "as_of_literal",
    "calendar_month",
    "calendar_year",
    "haversine_km",
    "iso_week",
    "iso_week_year",
    "local_time",
    "parse_bigint",
    "parse_decimal_comma",
    "unit_xyz_km",
]
