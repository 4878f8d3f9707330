"""Column expressions shared by the operators; all but text folding stay in the JVM."""

from evmart.functions.numbers import (
    parse_int32,
    percent_one_decimal,
    positive_digits,
    round_one_decimal,
    one_decimal_text,
)
from evmart.functions.text import fold_spelling, has_edge_space, lower_text
from evmart.functions.geo import great_circle_km, point_lat, point_lon, usable_point
from evmart.functions.time import month_end_days, delay_days, shift_month

__all__ = [
    "parse_int32",
    "percent_one_decimal",
    "positive_digits",
    "round_one_decimal",
    "one_decimal_text",
    "fold_spelling",
    "has_edge_space",
    "lower_text",
    "great_circle_km",
    "point_lat",
    "point_lon",
    "usable_point",
    "month_end_days",
    "delay_days",
    "shift_month",
]
