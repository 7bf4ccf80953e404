"""Sketch-based jobs stay within their error bounds; quality tallies and the
language model against plain Python over the same rows."""

import math
import os
from collections import Counter

import pandas as pd

import brute
from eddy.plans import language_model, messages, speeds, views, words


def _feed(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _within(est, exact, tight, loose):
    return abs(est - exact) <= max(2, tight * exact), abs(est - exact) <= max(2, loose * exact)


def _check_estimates(pairs):
    tight = [_within(e, x, 0.05, 0.15) for e, x in pairs]
    assert all(loose for _, loose in tight)
    assert sum(t for t, _ in tight) >= 0.95 * len(tight)


def _valid_sessions(base):
    df = _feed(base, "session_lines")
    out = []
    for lid, ts, line in zip(df["line_id"], df["ts"], df["line"]):
        if line is None:
            continue
        f = brute.java_split(line, ",")
        if len(f) == 3 and brute.java_double(f[2]) is not None:
            out.append((lid, ts, f[0], f[1], brute.java_double(f[2])))
    return out


def test_distinct_users_per_page(spark, sf001):
    rows = _valid_sessions(sf001)
    users, views_n = {}, Counter()
    for _, _, u, p, _ in rows:
        users.setdefault(p, set()).add(u)
        views_n[p] += 1
    got = {r.page: r for r in views.approx_distinct_users_per_page(spark, sf001).collect()}
    assert set(got) == set(users)
    assert all(got[p].views == views_n[p] for p in users)
    _check_estimates([(got[p].users, len(users[p])) for p in users])


def test_distinct_words_per_window(spark, sf001):
    lines = _feed(sf001, "word_lines")
    exact = {}
    for ts, line in zip(lines["ts"], lines["line"]):
        if line is None or pd.isna(ts):
            continue
        start = ts.floor("10s")
        for w in brute.java_split(line, " "):
            w = brute.java_strip(w)
            if w:
                exact.setdefault(start, set()).add(w)
    got = {pd.Timestamp(r.window_start).tz_localize("UTC"): r.distinct_words
           for r in words.approx_distinct_words_per_window(spark, sf001).collect()}
    assert set(got) == set(exact)
    _check_estimates([(got[k], len(v)) for k, v in exact.items()])


def test_speed_quantiles(spark, sf001):
    df = _feed(sf001, "speed_readings").drop_duplicates("reading_id")
    df = df[df["sensor_id"].notna()]
    vals = {}
    for sid, line in zip(df["sensor_id"], df["line"]):
        v = brute.java_double(line)
        if v is not None and not math.isnan(v):
            vals.setdefault(int(sid), []).append(v)
    got = {r.sensor_id: r for r in speeds.approx_speed_quantiles_per_sensor(spark, sf001).collect()}
    assert set(got) == set(vals)
    for sid, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[sid].readings == n
        for q, est in ((0.5, got[sid].p50), (0.95, got[sid].p95)):
            lo = vs.index(est) + 1
            hi = n - vs[::-1].index(est)
            target = q * n
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1), (sid, q, est)


def test_top_words_sliding(spark, sf001):
    got = words.approx_top_words_sliding(spark, sf001).toPandas()
    exact = words.sliding_word_count(spark, sf001).where("word != ''").toPandas()
    for start, g in exact.groupby("window_start"):
        counts = g.sort_values("count", ascending=False)
        total = counts["count"].sum()
        c10 = counts["count"].iloc[min(9, len(counts) - 1)]
        listed = got[got["window_start"] == start]
        assert len(listed) == min(10, len(counts))
        by_word = dict(zip(counts["word"], counts["count"]))
        for w, c in zip(listed["word"], listed["approx_count"]):
            assert abs(by_word[w] - c) <= 0.01 * total and by_word[w] >= c10 - 0.01 * total
        must = {w for w, c in by_word.items() if c > c10 + 0.01 * total}
        assert must <= set(listed["word"])


def test_invalid_line_counts(spark, sf001):
    got = {r.table_name: r for r in messages.invalid_line_counts(spark, sf001).collect()}
    df = _feed(sf001, "speed_readings")
    r = got["speed_readings"]
    assert r.rows == len(df) and r.copies == len(df) - df["reading_id"].nunique()
    assert r.null_lines == df["line"].isna().sum() and r.null_ts == df["ts"].isna().sum()
    assert r.invalid == sum(1 for s in df["line"] if s is not None and brute.java_double(s) is None)
    sal = _feed(sf001, "salary_lines")
    assert got["salary_lines"].invalid == sum(1 for s in sal["line"] if s is not None and len(brute.java_split(s, " ")) < 2)
    assert got["word_lines"].invalid == 0


def test_language_model_accuracy(spark, sf001, scratch):
    out = language_model.unknown_language_guess(spark, sf001, model_dir=os.path.join(scratch, "model")).toPandas()
    held = out[out["holdout"]]
    assert len(held) > 0 and (held["predicted_lang"] == held["given_lang"]).mean() >= 0.75
    assert out["msg_id"].is_unique
    assert out.loc[~out["holdout"], "given_lang"].isna().all()
    assert os.path.isdir(os.path.join(scratch, "model"))
