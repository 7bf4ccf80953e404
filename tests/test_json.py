"""JSON message parsing against Python's json module, row by row."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eddy.functions import allow_duplicate_keys, parse_json
from eddy.plans import parsing
from eddy.streaming.jobs import parse_messages


def _expected(line):
    if line is None or line.strip(" \t\r\n") == "":
        return False, None
    try:
        o = json.loads(line)
    except ValueError:
        return False, None
    if isinstance(o, dict) and "lang" in o:
        v = o["lang"]
        if v is None:
            return True, "null"
        if isinstance(v, (dict, list)):
            return True, ""
        if isinstance(v, bool):
            return True, "true" if v else "false"
        return True, str(v)
    return True, "unknown"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_language_matches_python_json(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for r in parsing.languages(spark, base).select("line", "valid", "lang").collect():
        ok, lang = _expected(r.line)
        assert bool(r.valid) == ok, r.line
        if ok:
            assert r.lang == lang, r.line


def test_edge_documents(spark):
    allow_duplicate_keys(spark)
    # Made-up message lines for the test, including broken ones.
    lines = ['{"lang":"en"}', ' {"lang":"fr"}\\t', '{"a":1} x', '{"lang":"a","lang":"b"}', "[1,2]", "42",
             '"lang"', "null", "", "{bad", '{"lang": null}', '{"lang": {"x": 1}}', "-7", "true x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.ok for r in df.select("line", parse_json("line").isNotNull().alias("ok")).collect()}
    for x in lines:
        assert got[x] == _expected(x)[0], x


def test_lateness_bound_counts(spark, sf001):
    import pandas as pd

    from eddy.plans import messages

    df = pd.read_parquet(os.path.join(sf001, "feed_messages.parquet"))
    df = df[df["ts"].notna()].drop_duplicates("msg_id").sort_values("msg_id")
    high, expected = None, {}
    for ts, line in zip(df["ts"], df["line"]):
        late = high is not None and ts < high - pd.Timedelta(minutes=10)
        high = ts if high is None else max(high, ts)
        ok, lang = _expected(line)
        if ok and not late:
            key = (ts.floor("10s").tz_convert(None).to_pydatetime(), lang)
            expected[key] = expected.get(key, 0) + 1
    got = {(r.window_start, r.lang): r["count"] for r in messages.language_count_with_lateness_bound(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("size,slide", [(10, None), (30, 5)])
def test_language_window_counts(spark, sf001, size, slide):
    import pandas as pd

    from eddy.plans import messages

    df = pd.read_parquet(os.path.join(sf001, "feed_messages.parquet"))
    expected = {}
    for ts, line in zip(df["ts"], df["line"]):
        ok, lang = _expected(line)
        if not ok or pd.isna(ts):
            continue
        step = slide or size
        last_start = ts.floor(f"{step}s")
        for k in range(size // step):
            start = (last_start - pd.Timedelta(seconds=k * step)).tz_convert(None).to_pydatetime()
            expected[(start, lang)] = expected.get((start, lang), 0) + 1
    fn = messages.language_count_sliding if slide else messages.language_count_tumbling
    got = {(r.window_start, r.lang): r["count"] for r in fn(spark, sf001).collect()}
    assert got == expected


def test_ingest_json_columns(spark, sf001, scratch):
    import pandas as pd

    from eddy.streaming import jobs

    out = jobs.ingest_json_feed(spark, os.path.join(sf001, "feed_messages.parquet"), jobs.StreamJob(os.path.join(scratch, "run")))
    got = [(r.msg_id, r.message_id, r.text, r.lang, r.screen_name,
            None if r.created_at is None else int(pd.Timestamp(r.created_at, tz="UTC").timestamp() * 1000))
           for r in out.collect()]
    df = pd.read_parquet(os.path.join(sf001, "feed_messages.parquet"))
    expected = []
    for mid, line in zip(df["msg_id"], df["line"]):
        ok, _ = _expected(line)
        if not ok:
            continue
        o = json.loads(line)
        if not isinstance(o, dict):
            continue

        def typed(v, kind):
            if kind is int:
                return v if isinstance(v, int) and not isinstance(v, bool) else None
            return v if isinstance(v, str) else None

        user = o.get("user")
        expected.append((int(mid), typed(o.get("id"), int), typed(o.get("text"), str), typed(o.get("lang"), str),
                         typed(user.get("screen_name"), str) if isinstance(user, dict) else None,
                         typed(o.get("created_at"), int)))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("line", [
    '{"a":1}{"b":2}', "[1] [2]", '"a" "b"', '{"a":1} junk }', '1,2', '1],["x"', "[1", "", " ", '"a', "{'a':1}", "nul",
    '{"a":1}', ' [1, {"b": null}] ', '"x"', "-1.5e3", "true", "null", '{"a":"}{"}', '\t{}\n',
])
def test_only_whole_json_texts_parse(spark, line):
    """Made-up lines, most of them broken on purpose: valid exactly where Python's json says so."""
    try:
        json.loads(line)
        valid = True
    except ValueError:
        valid = False
    row = spark.createDataFrame([(line,)], "line string").select(parse_json("line").isNotNull().alias("ok")).first()
    assert row.ok == valid


def test_dates_out_of_range_become_null(spark):
    lines = ['{"created_at": 9223372036854775807}', '{"created_at": -9223372036854775808}', '{"created_at": 1000}']
    rows = spark.createDataFrame([(k, None, x) for k, x in enumerate(lines)], "msg_id long, ts timestamp, line string")
    got = [r.created_at for r in parse_messages(rows).orderBy("msg_id").collect()]
    assert got[:2] == [None, None] and got[2] is not None
