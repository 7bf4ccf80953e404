"""Alerts and running aggregates against the sequential rules, on the sf0.01 feeds."""

import math
import os

import pandas as pd
import pytest

import brute
from eddy.plans import speeds, views, words


def _feed(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        if b is None or math.isnan(b):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def _speed_rows(base, per_sensor, event_time=False):
    df = _feed(base, "speed_readings")
    parsed = [brute.java_double(s) for s in df["line"]]
    df = df.assign(speed=parsed)[[p is not None for p in parsed]]
    if per_sensor:
        df = df[df["sensor_id"].notna()].drop_duplicates("reading_id")
    if event_time:
        df = df[df["ts"].notna()]
    return df


def _expected_alerts(base, per_sensor, mode, event_time=False):
    df = _speed_rows(base, per_sensor, event_time)
    order = ["ts", "reading_id"] if event_time else ["reading_id"]
    df = df.sort_values(order, kind="stable")
    groups = df.groupby("sensor_id", sort=False) if per_sensor else [(None, df)]
    out = {}
    for _, g in groups:
        for rid, (ex, c, a) in zip(g["reading_id"], brute.alerts(list(g["speed"]), mode=mode)):
            out.setdefault(rid, []).append((ex, c, a))
    return out


@pytest.mark.parametrize(
    "fn,per_sensor,mode,event_time",
    [
        (speeds.speed_alerts, False, "double", False),
        (speeds.speed_alerts_integer_average, False, "int", False),
        (speeds.speed_alerts_per_sensor, True, "double", False),
        (speeds.speed_alerts_integer_average_per_sensor, True, "int", False),
        (speeds.speed_alerts_event_time_per_sensor, True, "double", True),
    ],
)
def test_alerts_match_sequential(spark, sf001, fn, per_sensor, mode, event_time):
    expected = _expected_alerts(sf001, per_sensor, mode, event_time)
    got = fn(spark, sf001).toPandas()
    assert len(got) == sum(len(v) for v in expected.values())
    got_by_id = {}
    for r in got.itertuples():
        pa = None if pd.isna(r.prior_avg) else r.prior_avg
        pc = None if pd.isna(r.prior_count) else int(r.prior_count)
        got_by_id.setdefault(r.reading_id, []).append((bool(r.exceeded), pc, pa))
    for rid, exp in expected.items():
        g = sorted(got_by_id[rid], key=repr)
        e = sorted(exp, key=repr)
        for (ge, gc, ga), (ee, ec, ea) in zip(g, e):
            assert ge == ee and gc == ec and _same(ea, ga), (rid, g, e)


def test_alert_messages(spark, sf001):
    got = speeds.speed_alerts(spark, sf001).toPandas()
    for r in got.itertuples():
        if r.exceeded:
            avg = "NaN" if pd.isna(r.prior_avg) else brute.java_double_str(r.prior_avg)
            want = (f"EXCEEDED! The average speed of the last {int(r.prior_count)} car(s) was {avg}, "
                    f"your speed is {brute.java_double_str(r.speed)}")
        else:
            want = "Thank you for staying under the speed limit!"
        assert r.message == want
    reduced = speeds.speed_alerts_reduced(spark, sf001).where("not exceeded").select("message").distinct().collect()
    assert [r[0] for r in reduced] == ["Thanks, easy rider."]


def test_alert_state(spark, sf001):
    df = _speed_rows(sf001, True).sort_values("reading_id")
    got = {r.sensor_id: r for r in speeds.speed_alert_state_per_sensor(spark, sf001).collect()}
    assert len(got) == df["sensor_id"].nunique()
    for sid, g in df.groupby("sensor_id"):
        vals = list(g["speed"])
        brk = [i for i, v in enumerate(vals) if v >= 65 and not math.isnan(v)]
        open_vals = vals[brk[-1]:] if brk else vals
        r = got[sid]
        assert r.readings == len(vals) and r.breaches == len(brk) and r.open_count == len(open_vals)
        assert _same(sum(open_vals) / len(open_vals), r.open_avg)


def test_running_word_count(spark, sf001):
    lines = _feed(sf001, "word_lines").sort_values("line_id", kind="stable")
    toks = [(lid, pos, w) for lid, line in zip(lines["line_id"], lines["line"]) if line is not None
            for pos, w in enumerate(brute.java_split(line, " "))]
    toks.sort(key=lambda t: (t[0], t[1]))
    counts = brute.running_counts([w for _, _, w in toks])
    expected = sorted((lid, pos, w, c) for (lid, pos, w), c in zip(toks, counts))
    got = sorted(tuple(r) for r in words.running_word_count(spark, sf001).collect())
    assert got == expected


def _valid_views(base):
    df = _feed(base, "view_lines").sort_values("line_id", kind="stable")
    rows = []
    for lid, line in zip(df["line_id"], df["line"]):
        if line is None:
            continue
        f = brute.java_split(line, ",")
        if len(f) == 2 and brute.java_double(f[1]) is not None:
            rows.append((lid, f[0], brute.java_double(f[1])))
    return rows


def test_running_page_view_average_and_text(spark, sf001):
    rows = _valid_views(sf001)
    sums = brute.running_sums([p for _, p, _ in rows], [v for _, _, v in rows])
    expected = {}
    for (lid, page, _), (c, s) in zip(rows, sums):
        expected.setdefault(lid, []).append((page, s / c))
    got = views.running_page_view_average(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got:
        assert any(p == r.page and _same(a, r.average) for p, a in expected[r.line_id])
    text = {r.line_id: r.text for r in views.render_result_lines(spark, sf001).collect()}
    for lid, vals in expected.items():
        assert text[lid] in {f"({p},{brute.java_double_str(a)})" for p, a in vals}


def test_view_value_every_third(spark, sf001):
    rows = _valid_views(sf001)
    per_page = {}
    for _, page, v in rows:
        per_page.setdefault(page, []).append(v)
    expected = {}
    for page, vals in per_page.items():
        for i in range(len(vals) // 3):
            a, b, c = vals[3 * i: 3 * i + 3]
            expected[(page, i + 1)] = (a + b) + c
    got = {(r.page, r.window_no): r.total for r in views.view_value_every_third(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert _same(v, got[k])


def test_late_arrivals(spark, sf001):
    df = _feed(sf001, "speed_readings")
    df = df[df["ts"].notna()].drop_duplicates("reading_id").sort_values("reading_id")
    high = None
    expected = set()
    for rid, ts in zip(df["reading_id"], df["ts"]):
        if high is not None and ts < high - pd.Timedelta(minutes=10):
            expected.add(rid)
        high = ts if high is None else max(high, ts)
    got = {r.reading_id for r in speeds.late_arrivals(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("span", [3, 1000])
def test_running_totals_across_many_buckets(spark, sf001, span):
    from eddy.operators.running import order_bucket, running_totals

    rows = views.valid_views(spark, sf001)
    small = running_totals(rows, ["page"], ["line_id"], "seconds", bucket=order_bucket("line_id", span))
    big = running_totals(rows, ["page"], ["line_id"], "seconds")
    def rows_of(df):
        return sorted((r.line_id, r.page, r.run_count, "NaN" if math.isnan(r.run_sum) else round(r.run_sum, 6))
                      for r in df.collect())

    a, b = rows_of(small), rows_of(big)
    assert a == b


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600])
def test_split_sessions_match_session_windows(spark, sf001, bucket_seconds):
    from pyspark.sql import functions as F

    from eddy.operators.windows import session_agg, split_session_agg

    rows = views.valid_sessions(spark, sf001)
    aggs = [F.count(F.lit(1)).alias("views"), F.max("view_time").alias("m")]
    a = split_session_agg(rows, ["user_key"], aggs, bucket_seconds=bucket_seconds)
    b = session_agg(rows, ["user_key"], aggs)

    def rows_of(df):
        return sorted((r.user_key, r.session_start, r.session_end, r.views, "NaN" if math.isnan(r.m) else r.m)
                      for r in df.collect())

    assert rows_of(a) == rows_of(b)


@pytest.mark.parametrize(
    "fn,per_sensor,mode",
    [
        (speeds.speed_alerts, False, "double"),
        (speeds.speed_alerts_integer_average, False, "int"),
        (speeds.speed_alerts_integer_average_per_sensor, True, "int"),
    ],
)
def test_alerts_on_odd_rows(spark, fn, per_sensor, mode):
    """The small copy of the feeds with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = _expected_alerts(odd, per_sensor, mode)
    got = {}
    for r in fn(spark, odd).toPandas().itertuples():
        pa = None if pd.isna(r.prior_avg) else (int(r.prior_avg) if mode == "int" else r.prior_avg)
        got.setdefault(r.reading_id, []).append(
            (bool(r.exceeded), None if pd.isna(r.prior_count) else int(r.prior_count), pa))
    assert sum(len(v) for v in got.values()) == sum(len(v) for v in expected.values())
    for rid, exp in expected.items():
        for (ge, gc, ga), (ee, ec, ea) in zip(sorted(got[rid], key=repr), sorted(exp, key=repr)):
            assert ge == ee and gc == ec and _same(ea, ga), (rid, got[rid], exp)


def test_high_mark_across_bucket_groups(spark, sf001):
    from eddy.operators.running import order_bucket, running_max_before

    rows = spark.read.parquet(os.path.join(sf001, "speed_readings.parquet")).where("ts is not null").select("reading_id", "ts")
    small = running_max_before(rows, "reading_id", "ts", bucket=order_bucket("reading_id", 7), unique=True)
    big = running_max_before(rows, "reading_id", "ts", unique=True)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in big.collect())


def test_high_marks_of_each_key(spark):
    """Every key has an order of its own; rows that come twice count once."""
    from eddy.operators.running import order_bucket, running_max_before

    values = {"a": [5, None, 3, 9, 1, 9, 2], "b": [1, 7, None, 2, 8, 0, 3]}
    rows = [(key, k, v) for key in values for k, v in enumerate(values[key])]
    df = spark.createDataFrame(rows + rows[3:9], "key STRING, id BIGINT, v BIGINT")
    got = running_max_before(df, "id", "v", bucket=order_bucket("id", 2), unique=True, keys=["key"]).collect()
    want = [(key, k, v, max((x for x in values[key][:k] if x is not None), default=None)) for key, k, v in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
