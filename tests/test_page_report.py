"""The page view report after several deliveries against a plain tally of the whole feed."""

import datetime
import math
import os
from collections import defaultdict

import pytest

from brute import java_double, java_split
from eddy.plans.page_report import add_delivery, page_view_report, page_view_report_query
from eddy.sources import read_table
from feeds import stage


def tally(rows):
    sums = defaultdict(list)
    for r in {r.line_id: r for r in rows if r.ts is not None and r.line is not None}.values():
        parts = java_split(r.line, ",")
        if len(parts) == 2 and java_double(parts[1]) is not None:
            hour = r.ts.replace(minute=0, second=0, microsecond=0)
            for key in ((hour, parts[0]), (hour, None), (None, parts[0]), (None, None)):
                sums[key].append(java_double(parts[1]))
    return {key: (len(v), sum(v), sum(v) / len(v)) for key, v in sums.items()}


def same(report, want):
    rows = report.collect()
    got = {(r.hour_start, r.page): (r.views, r.total_seconds, r.average_seconds) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, nan_ok=True), key


def test_deliveries_add_up(spark, sf001, scratch):
    paths = stage(sf001, "view_lines", os.path.join(scratch, "staged"))
    for number, path in enumerate([*paths, paths[0]]):  # the first delivery comes again at the end
        updated = add_delivery(spark, spark.read.parquet(path), os.path.join(scratch, "report"), number)
    assert 0 < len(updated) < 4
    same(page_view_report(spark, os.path.join(scratch, "report")), tally(read_table(spark, sf001, "view_lines").collect()))


def test_only_hours_with_new_lines_are_written(spark, scratch):
    at = datetime.datetime(2026, 1, 1, 8, 30)
    rows = [(1, at, "home,3"), (2, at, ",5"), (3, at + datetime.timedelta(hours=1), "home,NaN"), (4, None, "home,1"), (5, at, None)]
    schema = "line_id long, ts timestamp, line string"
    assert len(add_delivery(spark, spark.createDataFrame(rows, schema), scratch, 0)) == 2
    late = spark.createDataFrame([(6, at, "cart,4"), (1, at, "home,3")], schema)
    assert len(add_delivery(spark, late, scratch, 1)) == 1
    assert add_delivery(spark, late.limit(0), scratch, 2) == []
    assert spark.read.parquet(f"{scratch}/hours/batch_id=1").select("hour").distinct().count() == 1
    report = page_view_report(spark, scratch)
    same(report, tally(spark.createDataFrame(rows, schema).union(late).collect()))
    assert math.isnan(report.where("hour_start is null and page is null").first().total_seconds)


def test_report_over_a_table(spark, sf001):
    same(page_view_report_query(spark, sf001), tally(read_table(spark, sf001, "view_lines").collect()))
