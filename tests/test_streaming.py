"""Streams equal batch results across stops and restarts.

Each feed is cut into several Parquet files in arrival order; the first files
are streamed, the job stops, the rest land and the job resumes from its
checkpoint with the same run folder.  The final output must equal the batch
job's rows, with nothing lost or repeated.
"""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.plans import messages, parsing, speeds, views, words
from eddy.sources import ID_COLUMN, table_path
from eddy.streaming import jobs
from eddy.streaming.runner import read_batches
from feeds import feed_dir, stage


def _rows(df: DataFrame):
    return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _run_in_two_steps(spark, sf001, scratch, name, run):
    staged = os.path.join(scratch, "staged")
    paths = stage(sf001, name, staged)
    job = jobs.StreamJob(os.path.join(scratch, "run"), max_files_per_trigger=1)
    src = feed_dir(scratch, paths, 2, name)
    run(src, job)
    feed_dir(scratch, paths, len(paths), name)
    return run(src, job)


@pytest.mark.parametrize(
    "name,stream_fn,batch_fn,cols",
    [
        ("word_lines", jobs.running_word_count, words.running_word_count, None),
        ("view_lines", jobs.running_page_view_average, views.running_page_view_average, None),
        ("speed_readings", jobs.speed_alerts, speeds.speed_alerts, None),
        ("speed_readings", jobs.speed_alerts_integer_average, speeds.speed_alerts_integer_average, None),
        ("speed_readings", jobs.speed_alerts_reduced, speeds.speed_alerts_reduced, None),
        ("speed_readings", jobs.speed_alerts_per_sensor, speeds.speed_alerts_per_sensor, None),
        ("feed_messages", jobs.language_count, messages.language_count_tumbling, None),
        ("word_lines", jobs.sliding_word_count, words.sliding_word_count, None),
        ("session_lines", jobs.session_max_view_time, views.session_max_view_time, None),
        ("speed_readings", jobs.distinct_speed_readings, None, None),
        ("number_lines", jobs.numeric_line_filter, parsing.numeric_line_filter, None),
        ("number_lines", jobs.numeric_line_rounding, parsing.numeric_line_rounding, None),
        ("word_lines", jobs.word_count_every_third, words.word_count_every_third, None),
    ],
)
def test_stream_resumes_to_batch_result(spark, sf001, scratch, name, stream_fn, batch_fn, cols):
    got = _run_in_two_steps(spark, sf001, scratch, name, lambda src, job: stream_fn(spark, src, job))
    if batch_fn is None:
        want = spark.read.parquet(table_path(sf001, name)).dropDuplicates([ID_COLUMN[name]])
    else:
        want = batch_fn(spark, sf001)
    got = got.select(*want.columns)
    if "average" in want.columns or "prior_avg" in want.columns:
        c = "average" if "average" in want.columns else "prior_avg"
        got = got.withColumn(c, F.round(c, 9))
        want = want.withColumn(c, F.round(c, 9))
    assert _rows(got) == _rows(want)


def test_join_stream_resumes(spark, sf001, scratch):
    staged_s = stage(sf001, "salary_lines", os.path.join(scratch, "s"))
    staged_d = stage(sf001, "dept_lines", os.path.join(scratch, "d"))
    job = jobs.StreamJob(os.path.join(scratch, "run"), max_files_per_trigger=1)
    s = feed_dir(scratch, staged_s, 2, "salary_lines")
    d = feed_dir(scratch, staged_d, 1, "dept_lines")
    jobs.salary_department_join(spark, s, d, job)
    feed_dir(scratch, staged_s, 4, "salary_lines")
    feed_dir(scratch, staged_d, 4, "dept_lines")
    got = jobs.salary_department_join(spark, s, d, job)
    assert _rows(got) == _rows(messages.salary_department_join(spark, sf001))


def test_ingest_feeds(spark, sf001, scratch):
    lines = jobs.ingest_line_feed(spark, table_path(sf001, "word_lines"), jobs.StreamJob(os.path.join(scratch, "a")))
    want = spark.read.parquet(table_path(sf001, "word_lines")).where("line is not null")
    assert _rows(lines) == _rows(want)
    msgs = jobs.ingest_json_feed(spark, table_path(sf001, "feed_messages"), jobs.StreamJob(os.path.join(scratch, "b")))
    total = spark.read.parquet(table_path(sf001, "feed_messages")).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "b", "quarantine")).count()
    assert msgs.count() + quarantined == total


def test_alerts_on_processing_time_trigger(spark, sf001, scratch):
    """A five-second trigger, stopped once caught up, then resumed after more input lands."""
    paths = stage(sf001, "speed_readings", os.path.join(scratch, "staged"), parts=2)
    job = jobs.StreamJob(os.path.join(scratch, "run"), available_now=False, processing_time="5 seconds",
                         stop_when_idle=True)
    src = feed_dir(scratch, paths, 1, "speed_readings")
    jobs.speed_alerts(spark, src, job)
    feed_dir(scratch, paths, 2, "speed_readings")
    got = jobs.speed_alerts(spark, src, job).withColumn("prior_avg", F.round("prior_avg", 9))
    want = speeds.speed_alerts(spark, sf001).withColumn("prior_avg", F.round("prior_avg", 9))
    assert _rows(got) == _rows(want)


def test_failed_batch_is_repeated_whole(spark, sf001, scratch, monkeypatch):
    """A run that fails after it wrote output, but before the commit, loses and repeats nothing."""
    write, calls = jobs.write_text_batch, []

    def fail_once(df, column, path, batch_id):
        calls.append(batch_id)
        write(df, column, path, batch_id)
        if calls == [0, 1]:
            raise OSError("made up for this test: the job fails here")

    monkeypatch.setattr(jobs, "write_text_batch", fail_once)
    paths = stage(sf001, "number_lines", os.path.join(scratch, "staged"))
    job = jobs.StreamJob(os.path.join(scratch, "run"), max_files_per_trigger=1)
    got = jobs.numeric_line_filter(spark, feed_dir(scratch, paths, len(paths), "number_lines"), job)
    want = parsing.numeric_line_filter(spark, sf001)
    assert calls == [0, 1, 1, 2, 3]
    assert _rows(got) == _rows(want)
    lines = read_batches(spark, job.out("kept_text"), "value STRING", "text")
    assert _rows(lines) == _rows(want.select("line"))
