"""Channel sessions and department payroll against plain loops over the feeds."""

import math
import os

import pandas as pd
import pytest

import brute
from eddy.plans import messages, words


def _feed(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_channel_sessions(spark, base):
    rows = _feed(base, "word_lines").dropna(subset=["channel", "ts", "line"]).drop_duplicates("line_id")
    expected = []
    for channel, own in rows.sort_values("ts").groupby("channel"):
        last = None
        for ts, line in zip(own["ts"], own["line"]):
            tokens = len(brute.java_split(line, " "))
            if last is None or ts - last > pd.Timedelta(seconds=60):
                expected.append([channel, ts, ts, 0, 0])
            last = expected[-1][2] = ts
            expected[-1][3] += 1
            expected[-1][4] += tokens
    got = words.channel_session_activity(spark, base).toPandas()
    found = sorted(got[["channel", "session_start", "session_end", "messages", "tokens"]].values.tolist())
    naive = lambda t: pd.Timestamp(t).tz_localize(None)
    assert [[c, naive(s), naive(e), m, t] for c, s, e, m, t in found] == sorted(
        [c, naive(s), naive(e) + pd.Timedelta(seconds=60), m, t] for c, s, e, m, t in expected)


def test_department_payroll(spark, base):
    def latest(table, value):
        rows = _feed(base, table).dropna(subset=["ts", "line"]).sort_values(["ts", "line_id"])
        found = {}
        for line in rows["line"]:
            fields = brute.java_split(line, " ")
            if len(fields) >= 2 and value(fields[1]) is not None:
                found[fields[0]] = value(fields[1])
        return found

    salaries, depts = latest("salary_lines", brute.java_double), latest("dept_lines", lambda s: s or None)
    expected = {}
    for name, salary in salaries.items():
        expected.setdefault(depts.get(name), []).append(salary)
    got = {r.dept: r for r in messages.department_payroll(spark, base).collect()}
    assert set(got) == set(expected)
    for dept, own in expected.items():
        assert got[dept].people == len(own)
        assert math.isclose(got[dept].total_salary, sum(own), rel_tol=1e-9)
        assert math.isclose(got[dept].average_salary, sum(own) / len(own), rel_tol=1e-9)
