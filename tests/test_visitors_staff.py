"""Related pages, visitor segments and staff history against plain loops."""

import datetime
import math
from collections import defaultdict

import numpy as np

from brute import java_double, java_split
from eddy.plans.staff import staff_history
from eddy.sources import read_table


def sessions(spark, base):
    """Pages of every session by user."""
    rows = defaultdict(list)
    for r in {r.line_id: r for r in read_table(spark, base, "session_lines").where("ts is not null and line is not null").collect()}.values():
        parts = java_split(r.line, ",")
        if len(parts) == 3 and java_double(parts[2]) is not None:
            rows[parts[0]].append((r.ts, parts[1]))
    out = defaultdict(list)
    for user, seen in rows.items():
        last = None
        for ts, page in sorted(seen):
            if last is None or ts - last > datetime.timedelta(seconds=10):
                out[user].append([])
            out[user][-1].append(page)
            last = ts
    return out


def test_staff_history(spark, sf001):
    news = defaultdict(dict)
    for kind, table in enumerate(("salary_lines", "dept_lines")):
        for r in sorted(read_table(spark, sf001, table).where("ts is not null and line is not null").collect()):
            parts = java_split(r.line, " ")
            value = None if len(parts) < 2 else java_double(parts[1]) if kind == 0 else parts[1] or None
            if value is not None:
                news[parts[0]].setdefault(r.ts, {})[kind] = value

    def text(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    want = []
    for name, moments in news.items():
        state, periods = (None, None), []
        for ts, new in sorted(moments.items()):
            after = tuple(text(new.get(kind, state[kind])) for kind in range(2))
            if after != state:
                periods.append((ts, after))
            state = after
        ends = [ts for ts, _ in periods[1:]] + [None]
        want += [(name, ts, end, *values) for (ts, values), end in zip(periods, ends)]
    got = [tuple(map(text, r)) for r in staff_history(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
