"""Small hand-built feeds with known answers, one per operator family.

All rows here are made up for the tests; times are seconds after the epoch.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from eddy.functions import allow_duplicate_keys
from eddy.operators import parse
from eddy.operators.combine import tumbling_window_join, union_streams
from eddy.operators.running import count_windows, running_totals
from eddy.operators.windows import session_agg, split_session_agg, windowed_agg


def _ts(sec):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


def _lines(spark, rows, with_ts=False):
    if with_ts:
        return spark.createDataFrame([(i, _ts(t), line) for i, (line, t) in enumerate(rows)], "seq bigint, ts timestamp, line string")
    return spark.createDataFrame([(i, line) for i, line in enumerate(rows)], "seq bigint, line string")


def test_running_word_count(spark):
    toks = parse.tokens(_lines(spark, ["a b a", "a"]))
    out = running_totals(toks, ["word"], ["seq", "pos"], count_name="count").orderBy("seq", "pos").collect()
    assert [(r["word"], r["count"]) for r in out] == [("a", 1), ("b", 1), ("a", 2), ("a", 3)]


def test_sliding_and_tumbling_windows(spark):
    toks = parse.tokens(_lines(spark, [("a", 100)], with_ts=True))
    sliding = windowed_agg(toks, ["word"], [F.count(F.lit(1)).alias("n")], "30 seconds", "5 seconds").collect()
    assert sorted(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) for r in sliding) == [75, 80, 85, 90, 95, 100]
    toks = parse.tokens(_lines(spark, [("a", 100), ("a", 109), ("a", 110)], with_ts=True))
    tumbling = windowed_agg(toks, ["word"], [F.count(F.lit(1)).alias("n")], "10 seconds").collect()
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r.n for r in tumbling}
    assert got == {100: 2, 110: 1}


def test_count_window(spark):
    toks = parse.tokens(_lines(spark, ["a a b a a", "a b a a"]))
    out = count_windows(toks, ["word"], ["seq", "pos"], size=3).collect()
    assert sorted((r["word"], r["window_no"], r["count"]) for r in out) == [("a", 1, 3), ("a", 2, 3)]


def test_union_keeps_duplicates(spark):
    left, right = _lines(spark, ["a", "b"]), _lines(spark, ["b"])
    assert sorted(r.line for r in union_streams(left, right).collect()) == ["a", "b", "b"]


def test_running_average_of_views(spark):
    df = parse.parse_view_line(_lines(spark, ["home,10", "cart,4", "home,5", "home,3,", "home", "home,", "home,1,2", "home,abc"]))
    assert [r.valid for r in df.orderBy("seq").collect()] == [True] * 4 + [False] * 4
    out = running_totals(df.where("valid"), ["page"], ["seq"], "seconds").orderBy("seq").collect()
    assert [(r.page, r.run_sum, r.run_count, r.run_sum / r.run_count) for r in out] == [
        ("home", 10.0, 1, 10.0), ("cart", 4.0, 1, 4.0), ("home", 15.0, 2, 7.5), ("home", 18.0, 3, 6.0)]


def test_session_max(spark):
    rows = [("u1,home,3", 0), ("u1,cart,9", 5), ("u1,home,7", 10), ("u1,home,2", 21)]
    df = parse.parse_session_line(_lines(spark, rows, with_ts=True))
    for fn in (session_agg, split_session_agg):
        out = fn(df, ["user_key", "page"], [F.max("view_time").alias("m")]).collect()
        got = sorted((r.page, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
                      int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.m) for r in out)
        assert got == [("cart", 5, 15, 9.0), ("home", 0, 20, 7.0), ("home", 21, 31, 2.0)]


def test_window_join(spark):
    sal = parse.parse_name_detail(_lines(spark, [("ann 100", 1), ("ann 110", 5), ("cy 70", 10), ("bob 90", 29), ("ann", 3)], True), "salary")
    dep = parse.parse_name_detail(_lines(spark, [("ann eng", 2), ("ann ops extra", 20), ("bob hr", 30)], True), "dept")
    out = tumbling_window_join(sal.where("valid"), dep.where("valid"), "name", "salary", "dept", "30 seconds").collect()
    assert sorted((r.name, r.salary, r.dept) for r in out) == [
        ("ann", "100", "eng"), ("ann", "100", "ops"), ("ann", "110", "eng"), ("ann", "110", "ops")]


def _speeds(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "seq bigint, speed double")


def test_message_language(spark):
    allow_duplicate_keys(spark)
    rows = [('{"lang":"en"}', 1), ('{"user":{"lang":"fr"}}', 1), ('{"id":1}', 1), ('{"lang":null}', 1),
            ('{"lang":7}', 1), ('{"lang":{"a":1}}', 1), ("{bad", 1)]
    df = parse.message_language(_lines(spark, rows, with_ts=True))
    got = [(r.valid, r.lang) for r in df.orderBy("seq").collect()]
    assert got == [(True, "en"), (True, "unknown"), (True, "unknown"), (True, "null"), (True, "7"), (True, ""), (False, None)]
    counts = windowed_agg(df.where("valid"), ["lang"], [F.count(F.lit(1)).alias("n")], "10 seconds").collect()
    assert {r.lang: r.n for r in counts} == {"en": 1, "unknown": 2, "null": 1, "7": 1, "": 1}
