"""Live jobs, stopped and resumed over feeds cut as they arrived, against plain loops over the whole tables."""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brute import alerts, java_double, java_split
from eddy.plans import messages
from eddy.sources import read_table, table_path
from eddy.streaming import live, live_alerts, monitors, word_bursts
from eddy.streaming.jobs import StreamJob
from feeds import feed_dir, stage

MINUTE = datetime.timedelta(minutes=1)
GAP = datetime.timedelta(seconds=10)  # of silence, which ends a session


def on_time(spark, base, name, delay=datetime.timedelta(minutes=10)):
    """Rows with a time, each id once, as two lists: in time and late."""
    rows = {r[0]: r for r in read_table(spark, base, name).where("ts is not null").collect()}
    fine, late, newest = [], [], None
    for _, row in sorted(rows.items()):
        (late if newest and row.ts < newest - delay else fine).append(row)
        newest = max(newest or row.ts, row.ts)
    return fine, late


def in_steps(base, scratch, names, run, steps=(1, 3, 4)):
    """Run a job again and again as more files land; the last run finishes it."""
    staged = {name: stage(base, name, os.path.join(scratch, "staged", name)) for name in names}
    job = StreamJob(os.path.join(scratch, "run"), max_files_per_trigger=1)
    for upto in steps:
        sources = {name: feed_dir(scratch, staged[name], upto, name) for name in names}
        out = run(sources, job, upto == steps[-1])
        yield sorted(map(tuple, out.collect()), key=str)


def session_line(line):
    parts = java_split(line, ",") if line is not None else []
    return parts[:2] if len(parts) == 3 and java_double(parts[2]) is not None else None


def staff_line(line):
    parts = java_split(line, " ") if line is not None else []
    return parts[:2] if len(parts) > 1 else None


def expected_volume(spark, base, names):
    out = []
    for name in names:
        fine, late = on_time(spark, base, name)
        rejects = {"session_lines": lambda x: session_line(x) is None, "word_lines": lambda x: x is None}[name]

        def per_minute(rows):
            return Counter(r.ts.replace(second=0, microsecond=0) for r in rows)

        rows, bad, tardy = per_minute(fine), per_minute(r for r in fine if rejects(r.line)), per_minute(late)
        at = min([*rows, *tardy])
        while at <= max([*rows, *tardy]):
            out.append((name, at, at + MINUTE, rows[at], bad[at], tardy[at]))
            at += MINUTE
    return sorted(out, key=str)


def test_minutes_close_once(spark, sf001, scratch):
    names = ["session_lines", "word_lines"]
    seen = list(in_steps(sf001, scratch, names, lambda src, job, end: monitors.feed_volume(spark, src, job, finish=end)))
    assert seen[-1] == expected_volume(spark, sf001, names)
    minutes = spark.read.parquet(os.path.join(scratch, "run", "minutes"))
    assert minutes.count() == minutes.select("feed", "window_start").distinct().count()
    published = [{r[:5] for r in step if r[3]} for step in seen]  # without the late rows, which are counted apart
    assert published[0] and published[0] < published[1] < published[2]


def test_minutes_keep_one_row_for_each_micro_batch(spark, sf001, scratch):
    """Rows are added up before they enter the state, which so grows with the minutes and not with the feed."""
    job = StreamJob(scratch)
    rows = monitors.feed_volume(spark, {"speed_readings": f"{sf001}/speed_readings.parquet"}, job, finish=True)
    admitted = spark.read.option("recursiveFileLookup", "true").parquet(job.out("admitted/speed_readings")).where("id is not null")
    assert admitted.count() == rows.where("rows > 0").count()


@pytest.mark.parametrize("module,run", [
    (monitors, lambda spark, path, job: monitors.feed_volume(spark, {"speed_readings": path}, job)),
    (live_alerts, live_alerts.live_speed_alerts)], ids=["minutes", "alerts"])
def test_each_row_is_read_once(spark, sf001, scratch, monkeypatch, module, run):
    """However often a micro-batch is used, its feed is not read again."""
    seen, read = spark.sparkContext.accumulator(0), module.read_feed_stream

    @F.udf("boolean")
    def count(_):
        seen.add(1)
        return True

    monkeypatch.setattr(module, "read_feed_stream", lambda *args: read(*args).where(count("reading_id")))
    path = table_path(sf001, "speed_readings")
    run(spark, path, StreamJob(scratch))
    assert 0 < seen.value <= spark.read.parquet(path).count()


def test_lines_without_counterpart(spark, sf001, scratch):
    names = ["salary_lines", "dept_lines"]
    groups = defaultdict(list)
    for name in names:
        for r in on_time(spark, sf001, name)[0]:
            if staff_line(r.line):
                start = r.ts.replace(second=r.ts.second // 30 * 30, microsecond=0)
                groups[start, staff_line(r.line)[0]].append((name, r.line_id, start, start + MINUTE / 2, *staff_line(r.line)))
    alone = [line for rows in groups.values() if len({r[0] for r in rows}) == 1 for line in rows]
    pairs = sum(a[0] < b[0] for rows in groups.values() for a in rows for b in rows)
    steps = in_steps(sf001, scratch, names, lambda src, job, end: monitors.reconciled_staff_lines(spark, src, job, finish=end))
    *_, last = steps
    assert len(last) == pairs + len(alone) and pairs > 100
    reconciled = spark.createDataFrame(last, monitors.RECONCILED_SCHEMA)
    assert sorted(map(tuple, monitors.unmatched_staff_lines(reconciled).collect()), key=str) == sorted(alone, key=str)


def test_lines_left_alone_are_read_once(spark, scratch):
    """One pass over the reconciled lines finds those of both feeds, also with empty or missing details."""
    start = datetime.datetime(2026, 6, 1, 8)
    span = (start, start + MINUTE / 2)
    rows = [(*span, "ann", 1, "10", 2, "x"), (*span, "bob", 3, "", None, None), (*span, None, None, None, 4, None)]
    path = os.path.join(scratch, "reconciled")
    spark.createDataFrame(rows, monitors.RECONCILED_SCHEMA).write.parquet(path)
    alone = monitors.unmatched_staff_lines(spark.read.schema(monitors.RECONCILED_SCHEMA).parquet(path))
    assert alone._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = sorted(map(tuple, alone.collect()), key=str)
    assert got == [("dept_lines", 4, *span, None, None), ("salary_lines", 3, *span, "bob", "")]


def sessions_of(rows):
    """Cut one user's sorted views where the silence is longer than the gap."""
    cuts = [0, *(k for k in range(1, len(rows)) if rows[k][0] - rows[k - 1][0] > GAP), len(rows)]
    return [rows[a:b] for a, b in zip(cuts, cuts[1:])]


def expected_carts(spark, base):
    views = defaultdict(list)
    for r in on_time(spark, base, "session_lines")[0]:
        if session_line(r.line):
            user, page = session_line(r.line)
            views[user].append((r.ts, r.line_id, page))
    out = []
    for user, rows in views.items():
        for one in sessions_of(sorted(rows)):
            pages = [page for _, _, page in one]
            if "cart" in pages:
                last = len(pages) - 1 - pages[::-1].index("cart")
                if "checkout" not in pages[last:]:
                    out.append((user, one[0][0], one[-1][0] + GAP, one[last][0], len(one)))
    return sorted(out, key=str)


def test_abandoned_carts(spark, sf001, scratch):
    steps = list(in_steps(sf001, scratch, ["session_lines"], lambda src, job, end: monitors.abandoned_carts(
        spark, src["session_lines"], job, finish=end)))
    assert steps[-1] == expected_carts(spark, sf001)
    assert steps[0] and set(steps[0]) < set(steps[1]) < set(steps[2])


def test_sessions_are_published_when_they_end(spark, sf001, scratch):
    views, want = defaultdict(list), []
    for r in on_time(spark, sf001, "session_lines")[0]:
        if session_line(r.line):
            user, page = session_line(r.line)
            views[user].append((r.ts, r.line_id, page, java_double(java_split(r.line, ",")[2])))
    for user, rows in views.items():
        for one in sessions_of(sorted(rows)):
            longest = max(one, key=lambda v: (v[3] != v[3], 0.0 if v[3] != v[3] else v[3], v[:2]))
            want.append((user, one[0][0], one[-1][0] + GAP, len(one), longest[3], longest[2]))
    steps = list(in_steps(sf001, scratch, ["session_lines"], lambda src, job, end: monitors.live_session_summary(
        spark, src["session_lines"], job, finish=end)))
    assert list(map(str, steps[-1])) == list(map(str, sorted(want, key=str)))  # as text, so that NaN equals itself
    published = [set(map(str, step)) for step in steps]
    assert published[0] and published[0] < published[1] < published[2]


def test_a_view_between_two_open_sessions_joins_them(spark, scratch):
    start = datetime.datetime(2026, 6, 1, 8, tzinfo=datetime.timezone.utc)
    feed = os.path.join(scratch, "session_lines")
    job = StreamJob(os.path.join(scratch, "run"))
    for day, (first_id, seconds) in enumerate([(1, (0, 16)), (3, (8,)), (4, (3600,))]):  # made-up views of one user
        rows = [(first_id + k, start + datetime.timedelta(seconds=s), f"u1,home,{s}") for k, s in enumerate(seconds)]
        spark.createDataFrame(rows, "line_id BIGINT, ts TIMESTAMP, line STRING").coalesce(1).write.mode("append").parquet(feed)
        got = monitors.live_session_summary(spark, feed, job).collect()
        assert len(got) == (day == 2)  # nothing is final before time has moved on
    assert (got[0].views, got[0].max_view_time) == (3, 16.0)


def test_language_windows_close_once(spark, sf001, scratch):
    fine, late = on_time(spark, sf001, "feed_messages")
    langs = {r.msg_id: r.lang for r in messages.languages(spark, sf001).where("valid").collect()}

    def per_window(rows):
        return Counter((r.ts.replace(second=r.ts.second // 10 * 10, microsecond=0), langs[r.msg_id])
                       for r in rows if r.msg_id in langs)

    counts, tardy = per_window(fine), per_window(late)
    want = [(start, start + datetime.timedelta(seconds=10), lang, counts[start, lang], tardy[start, lang])
            for start, lang in {*counts, *tardy}]
    steps = list(in_steps(sf001, scratch, ["feed_messages"], lambda src, job, end: monitors.live_language_count(
        spark, src["feed_messages"], job, finish=end)))
    assert steps[-1] == sorted(want, key=str) and tardy
    published = [{r[:4] for r in step if r[3]} for step in steps]
    assert published[0] and published[0] < published[1] < published[2]


def expected_alerts(spark, base):
    readings = defaultdict(list)
    for r in on_time(spark, base, "speed_readings")[0]:
        if r.sensor_id is not None and java_double(r.line) is not None:
            readings[r.sensor_id].append((r.ts, r.reading_id, java_double(r.line)))
    out = []
    for sensor, rows in readings.items():
        rows.sort(key=lambda r: r[:2])
        for (ts, reading_id, speed), (exceeded, count, mean) in zip(rows, alerts([r[2] for r in rows])):
            if exceeded:
                out.append((sensor, reading_id, ts, speed, count, mean))
    return plain(out)


def plain(rows):
    return sorted((tuple(str(round(v, 7)) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("recorded,steps", [(0.0, (1, 3, 4)), (0.4, (2, 4)), (1.0, (4,))])
def test_alerts_while_the_feed_runs(spark, sf001, scratch, recorded, steps):
    """Neither stops nor the share that is read as history change an alert."""
    table = read_table(spark, sf001, "speed_readings")
    newest = table.selectExpr("max(reading_id)").first()[0]
    history = table.where(table.reading_id <= newest * recorded) if recorded else None
    seen = list(in_steps(sf001, scratch, ["speed_readings"], lambda src, job, end: live_alerts.live_speed_alerts(
        spark, src["speed_readings"], job, history, finish=end), steps))
    want, got = expected_alerts(spark, sf001), plain(seen[-1])
    assert len(got) == len(want)
    assert [pair for pair in zip(got, want) if pair[0] != pair[1]] == []
    for before, after in zip(seen, seen[1:]):
        assert before and set(plain(before)) < set(plain(after))


def expected_bursts(spark, base):
    places = defaultdict(list)
    for r in on_time(spark, base, "word_lines")[0]:
        for pos, word in enumerate(java_split(r.line, " ") if r.line is not None else []):
            places[word].append((r.ts, r.line_id, pos))
    out = []
    for word, rows in places.items():
        groups = []
        for ts, _, _ in sorted(rows):
            if not groups or len(groups[-1]) == 3 or ts - groups[-1][0] > MINUTE:
                groups.append([])
            groups[-1].append(ts)
        out += [(word, no, g[0], g[-1], len(g), len(g) == 3) for no, g in enumerate(groups, 1)]
    return sorted(out, key=str)


def test_bursts_of_words(spark, sf001, scratch):
    steps = list(in_steps(sf001, scratch, ["word_lines"], lambda src, job, end: word_bursts.word_bursts(
        spark, src["word_lines"], job, finish=end)))
    want = expected_bursts(spark, sf001)
    assert len(steps[-1]) == len(want)
    assert [pair for pair in zip(steps[-1], want) if pair[0] != pair[1]] == []
    assert steps[0] and set(steps[0]) < set(steps[1]) < set(steps[2])


def test_odd_and_empty_feeds(spark, sf001, scratch):
    odd = os.path.join(os.path.dirname(sf001), "odd")
    if os.path.isdir(odd):
        got = monitors.abandoned_carts(spark, table_path(odd, "session_lines"), StreamJob(os.path.join(scratch, "a")), finish=True)
        assert sorted(map(tuple, got.collect()), key=str) == expected_carts(spark, odd)
    none = os.path.join(scratch, "none.parquet")
    read_table(spark, sf001, "session_lines").limit(0).write.parquet(none)
    assert monitors.abandoned_carts(spark, none, StreamJob(os.path.join(scratch, "b")), finish=True).count() == 0


@pytest.mark.parametrize("job_name", ["carts", "alerts"])
def test_replayed_micro_batches_change_nothing(spark, sf001, scratch, monkeypatch, job_name):
    """The first attempt to publish fails after its rows were admitted; they are admitted again."""
    write, failed = live.write_batch, []

    def fail_once(df, path, batch_id):
        write(df, path, batch_id)
        if path.endswith("marks") and not failed:
            failed.append(batch_id)
            raise OSError("made up for this test: the job fails here")

    monkeypatch.setattr(live, "write_batch", fail_once)
    job = StreamJob(os.path.join(scratch, "run"))
    if job_name == "carts":
        got = monitors.abandoned_carts(spark, table_path(sf001, "session_lines"), job, finish=True)
        assert sorted(map(tuple, got.collect()), key=str) == expected_carts(spark, sf001)
    else:
        got = live_alerts.live_speed_alerts(spark, table_path(sf001, "speed_readings"), job, finish=True)
        assert plain(map(tuple, got.collect())) == expected_alerts(spark, sf001)
    assert failed == [0]
