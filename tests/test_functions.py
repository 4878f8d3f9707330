"""Column functions against plain-Python statements of the same rules, on generated values."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evmart.functions import (
    delay_days,
    great_circle_km,
    one_decimal_text,
    parse_int32,
    point_lat,
    point_lon,
    positive_digits,
    round_one_decimal,
    shift_month,
)

# surrounding ASCII white space, sign and digits, optional fraction
INT_TEXT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0b\f\r]*")


def py_parse_int32(text):
    if text is None:
        return None
    m = INT_TEXT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


int_texts = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33).map(str),
    st.builds(lambda i, f, pad: f"{pad}{i}.{f}{pad}", st.integers(-99999, 99999), st.integers(0, 999), st.sampled_from(["", " ", "  "])),
    st.sampled_from(["1,200", "1e3", "x", "", ".5", "+5", "-0", "12.", " 7 "]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(int_texts, min_size=50, max_size=200))
def test_parse_int32_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_int32(F.col("t"))).collect()]
    assert got == [py_parse_int32(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_one_decimal_rounding_matches_python_round(spark, values):
    values = values + [x / 100 for x in range(-500, 500, 5)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(round_one_decimal(F.col("x")), one_decimal_text(F.col("x"))).collect()
    for v, (rounded, text) in zip(values, rows):
        assert rounded == round(v, 1), v
        assert float(text) == round(v, 1) and re.fullmatch(r"-?[0-9]+\.[0-9]", text), (v, text)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)),
                min_size=20, max_size=100))
def test_great_circle_matches_haversine(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (la1, lo1, la2, lo2), km in zip(points, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        want = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))
        assert math.isclose(km, want, rel_tol=1e-9, abs_tol=1e-6)


def test_points_parse_only_well_formed_text(spark):
    # made-up location texts, a few deliberately malformed
    cases = ["POINT (-99.5 34.25)", "POINT (+1 -2)", "POINT (.5 7.)", "POINT(-99.5 34.25)", "POINT (-99.5  34.25)",
             "point (1 2)", "POINT (1 2) ", "POINT (a b)", None]
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    got = [tuple(r) for r in df.select(point_lon(F.col("p")), point_lat(F.col("p"))).collect()]
    assert got[:3] == [(-99.5, 34.25), (1.0, -2.0), (0.5, 7.0)]
    assert all(g == (None, None) for g in got[3:])


def test_positive_digits(spark):
    cases = ["0", "00", "12", "012", " 12", "1.5", "-3", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(positive_digits(F.col("t"), "bigint")).collect()]
    assert got == [None, None, 12, 12, None, None, None, None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(2000, 2030), st.integers(1, 12), st.integers(-30, 30)), min_size=20, max_size=100))
def test_month_shift_matches_calendar(spark, cases):
    df = spark.createDataFrame([(f"{y}-{m:02d}", k) for y, m, k in cases], "m string, k int")
    got = [r[0] for r in df.select(shift_month(F.col("m"), F.col("k"))).collect()]
    for (y, m, k), text in zip(cases, got):
        total = y * 12 + (m - 1) + k
        assert text == f"{total // 12}-{total % 12 + 1:02d}"


def test_delay_is_measured_from_the_first_instant_of_the_next_month_utc(spark):
    landed = dt.datetime(2024, 2, 8, 12, 0, 0)
    df = spark.createDataFrame([("2024-01", landed), ("2024-12", dt.datetime(2025, 1, 1))], "m string, t timestamp")
    got = [r[0] for r in df.select(delay_days(F.col("m"), F.col("t"))).collect()]
    assert got == [7.5, 0.0]
