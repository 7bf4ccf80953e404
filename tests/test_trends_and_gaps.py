"""Page flow, silences, trending words and arrival delays against plain loops over the feeds."""

import json
import math
import os
import unicodedata
from collections import Counter

import pandas as pd
import pytest

import brute
from eddy.plans import messages, speeds, views
from eddy.sources import ID_COLUMN


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _feed(base, name):
    rows = pd.read_parquet(os.path.join(base, f"{name}.parquet")).dropna(subset=["ts"]).drop_duplicates(ID_COLUMN[name])
    return rows.assign(us=pd.to_datetime(rows["ts"], utc=True).dt.as_unit("us").astype("int64"))


def test_page_flow(spark, base):
    expected, last = Counter(), {}
    for row in _feed(base, "session_lines").dropna(subset=["line"]).sort_values(["us", "line_id"]).itertuples():
        fields = brute.java_split(row.line, ",")
        if len(fields) != 3 or brute.java_double(fields[2]) is None:
            continue
        user, page = fields[:2]
        before = last.get(user)
        if before and row.us - before[0] <= 10_000_000:
            expected[before[1], page] += 1
        else:
            expected[None, page] += 1
            if before:
                expected[before[1], None] += 1
        last[user] = row.us, page
    for _, page in last.values():
        expected[page, None] += 1
    totals = Counter()
    for (source, _), n in expected.items():
        totals[source] += n
    got = views.page_flow(spark, base).collect()
    assert {(r.from_page, r.to_page): r.moves for r in got} == expected and len(got) == len(expected)
    assert all(math.isclose(r.share, r.moves / totals[r.from_page]) for r in got)


def test_sensor_silences(spark, base):
    rows = _feed(base, "speed_readings").dropna(subset=["sensor_id"])
    expected = set()
    for sensor, own in rows.sort_values("us").groupby("sensor_id"):
        times = own["us"].tolist()
        gaps = [b - a for a, b in zip(times, times[1:])]
        if gaps:
            usual = pd.Series(gaps).median()
            steps = [*zip(times, times[1:], gaps), (times[-1], None, rows["us"].max() - times[-1])]
            expected |= {(int(sensor), a, b, n / 1e6, usual / 1e6) for a, b, n in steps if n > 10 * usual}
    frame = speeds.sensor_silences(spark, base).selectExpr(
        "sensor_id", "unix_micros(silence_start)", "unix_micros(silence_end)", "silence_seconds", "usual_gap_seconds")
    got = [tuple(r) for r in frame.collect()]
    assert set(got) == expected and len(got) == len(expected)


def _bare(piece):
    keep = [i for i, c in enumerate(piece) if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"]
    return piece[keep[0] : keep[-1] + 1].lower() if keep else ""


def test_trending_words(spark, base):
    langs = {r.msg_id: r.lang for r in messages.languages(spark, base).where("valid").collect()}
    used, hours = {}, set()
    for row in _feed(base, "feed_messages").dropna(subset=["line"]).itertuples():
        try:
            message = json.loads(row.line)
        except ValueError:
            continue
        if not isinstance(message, dict) or not isinstance(message.get("text"), str):
            continue
        hour = row.us // 3_600_000_000
        hours.add(hour)
        for word in {_bare(piece) for piece in message["text"].split()} - {""}:
            counts = used.setdefault((hour, langs[row.msg_id]), Counter())
            counts[word] += 1
    expected = set()
    for (hour, lang), counts in used.items():
        before = used.get((hour - 1, lang), Counter())
        risen = sorted((before[w] - n, -n, w) for w, n in counts.items() if n > before[w])
        if hour > min(hours):
            expected |= {(hour * 3600, lang, i + 1, w, -n, -rise) for i, (rise, n, w) in enumerate(risen[:10])}
    got = messages.trending_words(spark, base).selectExpr(
        "unix_seconds(window_start)", "lang", "rank", "word", "messages", "rise").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_feed_arrival_delay_quantiles(spark, base):
    got = {r.feed: r for r in messages.feed_arrival_delay_quantiles(spark, base).collect()}
    assert set(got) == set(ID_COLUMN)
    for name, id_col in ID_COLUMN.items():
        times = _feed(base, name).sort_values(id_col)["us"]
        delays = sorted((times.cummax() - times).tolist())
        n = len(delays)
        assert (got[name].rows, got[name].late_rows) == (n, sum(d > 0 for d in delays))
        for column, part in (("p50", 500), ("p90", 900), ("p99", 990), ("p999", 999)):
            assert got[name][column] == delays[-(-n * part // 1000) - 1] / 1e6
        assert got[name].max_delay == delays[-1] / 1e6


def test_delay_quantiles_of_empty_feeds(spark, scratch):
    for name, id_col in ID_COLUMN.items():
        spark.createDataFrame([], f"{id_col} long, ts timestamp, line string").write.parquet(f"{scratch}/{name}.parquet")
    got = messages.feed_arrival_delay_quantiles(spark, scratch).collect()
    assert sorted((r.feed, r.rows, r.late_rows, r.p50, r.max_delay) for r in got) == sorted(
        (name, 0, 0, None, None) for name in ID_COLUMN)
