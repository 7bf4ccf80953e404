"""Scalar expressions against the golden cases and the plain-Python rules."""

import math

from pyspark.sql import functions as F

import brute
from eddy.functions import (
    clamp_int_trunc,
    with_java_double_text,
    parse_java_double,
    round_half_up,
    split_fields,
    strip_controls,
)

NUMERIC_CASES = [
    ("2.4", 2), ("2.5", 3), ("-2.5", -2), (" 3.5 ", 4), ("1e3", 1000), ("1d", 1), ("0x1p3", 8),
    ("0.49999999999999994", 0), ("NaN", 0), ("Infinity", 9223372036854775807),
    ("-Infinity", -9223372036854775808), ("1e300", 9223372036854775807), ("-0.0", 0),
    ("4.5f", 5), ("+4", 4), (".5", 1), ("5.", 5), ("1e-400", 0), ("\t7\r", 7), ("6.5E1", 65),
]
NOT_NUMBERS = ["inf", "nan", "abc", "1,000", "", "1_000", "0x10", "٣", "70 km/h", "１２", "  ", "NaNd", "Infinityf", "."]


def test_parse_and_round(spark):
    rows = [(s,) for s, _ in NUMERIC_CASES] + [(s,) for s in NOT_NUMBERS] + [(None,)]
    df = spark.createDataFrame(rows, "line string")
    got = df.select("line", parse_java_double("line").alias("v")).withColumn("r", round_half_up("v")).collect()
    expected = dict(NUMERIC_CASES)
    for r in got:
        if r.line in expected:
            assert r.r == expected[r.line], r
            ref = brute.java_double(r.line)
            assert (math.isnan(ref) and math.isnan(r.v)) or ref == r.v
        else:
            assert r.v is None and r.r is None, r


def test_split_fields_golden(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"], "": [""], "   ": [], "a\t A": ["a\t", "A"]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    for r in df.select("line", split_fields("line", " ").alias("f")).collect():
        if r.line is None:
            assert r.f is None
        else:
            assert r.f == cases[r.line] == brute.java_split(r.line, " ")


def test_split_commas(spark):
    cases = ["home,3,", "home,", "home", ",5", "a,,b,,", ",,,"]
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    for r in df.select("line", split_fields("line", ",").alias("f")).collect():
        assert r.f == brute.java_split(r.line, ","), r


def test_strip_keeps_nbsp(spark):
    df = spark.createDataFrame([("\t a  \r",), (" x",)], "s string")
    got = [r[0] for r in df.select(strip_controls("s")).collect()]
    assert got == ["a ", " x"]


def test_java_double_string(spark):
    values = [70.0, 1e7, 9999999.0, 0.001, 0.0001, 56.833333333333336, 1.0e-5, -0.0, 0.0, 123456789.0,
              math.nan, math.inf, -math.inf, 2.0e23, 56.25, 65.0, 1.0 / 3, 2.82879384806159e17, -7.5, 1e-3 * 3,
              1.7976931348623157e308, 100.0, 12345.678]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in with_java_double_text(df, "x", "s").collect():
        assert r.s == brute.java_double_str(r.x), (r.x, r.s)


def test_int_trunc(spark):
    df = spark.createDataFrame([(v,) for v in [9.5, -9.5, math.nan, 3e9, -3e9, math.inf, -0.2]], "x double")
    got = [r[0] for r in df.select(clamp_int_trunc("x")).collect()]
    assert got == [9, -9, 0, 2147483647, -2147483648, 2147483647, 0]


def test_java_double_string_random(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.uniform(0, 200) / rnd.randint(1, 9) for _ in range(3000)] + [rnd.uniform(-1e-6, 1e12) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bad = [(r.x, r.s) for r in with_java_double_text(df, "x", "s").collect() if r.s != brute.java_double_str(r.x)]
    assert not bad, bad[:5]
