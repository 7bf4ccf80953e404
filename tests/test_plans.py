"""Plan checks: batch jobs stay on the JVM and keep scans pruned."""

import pytest

from eddy.plans import messages, parsing, speeds, views, words
from eddy.sources import sized_state

BATCH = [
    parsing.numeric_line_filter, parsing.view_line_parsing, parsing.line_tokens, parsing.message_language,
    words.running_word_count, words.word_count_every_third, words.sliding_word_count,
    words.approx_top_words_sliding, views.running_page_view_average, views.render_result_lines,
    views.view_value_every_third, views.session_max_view_time, views.session_view_summary,
    speeds.speed_alerts, speeds.speed_alerts_integer_average_per_sensor, speeds.speed_alert_state_per_sensor,
    speeds.speed_alert_segments, speeds.late_arrivals, speeds.approx_speed_quantiles_per_sensor,
    messages.salary_department_join, messages.language_count_with_lateness_bound, messages.invalid_line_counts,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_alert_scan_reads_two_columns(spark, sf001):
    plan = speeds.speed_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,line:string>" in plan


def test_running_join_reuses_window_partitioning(spark, sf001):
    """The join back to windowed rows must not shuffle those rows a second time."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(words.running_word_count(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert not any("coalesce(" in e or "isnull(" in e for e in exchanges)


def test_window_statistics_run_in_small_tasks(spark, sf001):
    """Shuffles are cut finely for this query alone, and the caller's settings hold."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        used = speeds.tumbling_speed_stats_per_sensor(spark, sf001).sparkSession.conf
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert used.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert used.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None


@pytest.mark.parametrize("job", [
    speeds.speed_alerts_integer_average_per_sensor,
    speeds.speed_alerts_integer_average,
    messages.feed_arrival_delay_quantiles,
    words.sliding_word_count_per_channel,
])
def test_large_feeds_are_cut_into_small_tasks(spark, sf001, job):
    assert job(spark, sf001).sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_stream_state_has_more_parts_for_a_larger_feed(spark, scratch):
    with open(f"{scratch}/rows.parquet", "wb") as file:
        file.truncate(100 << 20)
    assert int(sized_state(spark, scratch).conf.get("spark.sql.shuffle.partitions")) == 13
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
