"""Speed alerts per sensor, published while the feed runs.

Readings are taken in event-time order.  Those that later ones could still
precede wait in the sensor's state until the watermark has passed them.  A job
may start from recorded history: the batch plan reports on its readings and
leaves each sensor's open segment as the initial state of the stream.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

from eddy.functions import parse_java_double
from eddy.operators.alerts import DEFAULT_THRESHOLD, alert_state, threshold_alerts
from eddy.operators.running import time_bucket
from eddy.sources import read_feed_stream, read_table, table_path
from eddy.streaming.in_order import InOrder
from eddy.streaming.jobs import StreamJob, keep_state_on_disk
from eddy.streaming.live import DELAY_SECONDS, kept_until_done, mark_late, newest, run_live
from eddy.streaming.runner import new_run_dir, read_batches, write_batch

FEED = "speed_readings"
ALERTS = "sensor_id BIGINT, reading_id BIGINT, ts TIMESTAMP, speed DOUBLE, prior_count BIGINT, prior_avg DOUBLE"
SEGMENTS = "sensor_id BIGINT, readings BIGINT, total DOUBLE"


class SpeedAlerts(InOrder):
    """One sensor: readings that wait for their turn, and the count and sum of the open segment."""

    waiting = "us BIGINT, id BIGINT, speed DOUBLE"
    order = 2
    results = ["sensor_id", "reading_id", "us", "speed", "prior_count", "prior_avg"]

    def __init__(self, threshold: float):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.segment = handle.getValueState("segment", "readings BIGINT, total DOUBLE")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        row = initialState.iloc[0]
        self.segment.update((int(row["readings"]), float(row["total"])))

    def take(self, key: tuple, ready: list[tuple], passed: int) -> tuple[list[tuple], int | None]:
        if not ready:
            return [], None
        readings, total = self.segment.get() or (0, 0.0)
        alerts = []
        for us, reading_id, speed in ready:
            if speed >= self.threshold:  # never true for NaN
                alerts.append((key[0], reading_id, us, speed, readings, total / readings if readings else math.nan))
                readings, total = 0, 0.0
            readings, total = readings + 1, total + speed
        self.segment.update((readings, total))
        return alerts, None


def _readings(rows: DataFrame) -> DataFrame:
    """Rows as the live streams take them; a bad line or a missing sensor still moves time forward."""
    speed = parse_java_double("line")
    return rows.select(F.lit(FEED).alias("feed"), F.col("reading_id").alias("id"), "ts", "sensor_id", speed.alias("speed"),
                       (speed.isNotNull() & F.col("sensor_id").isNotNull()).alias("kept"))


def record_history(spark: SparkSession, history: DataFrame, job: StreamJob, delay_seconds: float, threshold: float) -> None:
    """Report on recorded readings and leave what the stream needs to go on from them.

    Readings that live ones could still precede are handed to the stream.
    """
    with kept_until_done() as keep:
        marked = mark_late(_readings(history), [FEED], [], delay_seconds, keep)
        marks = newest(marked)
        limit = marks.select("newest_us").collect()
        kept = marked.where("kept").drop("kept")
        fine = kept.where("not late").drop("late")
        settled = F.unix_micros("ts") < (limit[0][0] if limit else 0) - int(delay_seconds * 1e6)
        past = fine.where(settled).withColumnRenamed("id", "reading_id")
        order, ranges = ["ts", "reading_id"], time_bucket("ts", span_seconds=60)
        alerts = threshold_alerts(past, ["sensor_id"], order, threshold=threshold, bucket=ranges, keep=keep).where("exceeded")
        write_batch(alerts.select("sensor_id", "reading_id", "ts", "speed", "prior_count", "prior_avg"), job.out("recorded"), -1)
        state = alert_state(past, ["sensor_id"], order, threshold=threshold, bucket=ranges)
        write_batch(state.select("sensor_id", F.col("open_count").alias("readings"),
                                 (F.col("open_avg") * F.col("open_count")).alias("total")), job.out("segments"), -1)
        write_batch(fine.where(~settled), job.out(f"admitted/{FEED}"), -1)
        write_batch(kept.where("late").drop("late"), job.out("late"), -1)
        write_batch(marks, job.out("marks"), -1)  # last, as it tells that history is complete


def live_speed_alerts(spark: SparkSession, source: str, job: StreamJob, history: DataFrame | None = None,
                      delay_seconds: float = DELAY_SECONDS, threshold: float = DEFAULT_THRESHOLD,
                      finish: bool = False) -> DataFrame:
    """One row per reading at or above ``threshold``, with the readings since the sensor's last one.

    ``history`` holds recorded rows of the feed; it counts when the job first
    runs, and rows up to its newest id are then skipped in the stream.  How
    much of the feed is read that way changes no result.  Readings more than
    ``delay_seconds`` late are left out and kept in the side table ``late``.
    All readings of one sensor in a micro-batch pass through one task, so
    bound a large backlog with ``max_files_per_trigger`` or read it as history.
    """
    if history is not None and read_batches(spark, job.out("marks"), "feed STRING").isEmpty():
        record_history(spark, history, job, delay_seconds, threshold)
    segments = read_batches(spark, job.out("segments"), SEGMENTS)

    keep_state_on_disk(spark)

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        readings = admitted[FEED].select("sensor_id", "id", F.unix_micros("ts").alias("us"), "speed")
        alerts = readings.groupBy("sensor_id").transformWithStateInPandas(
            SpeedAlerts(threshold), "sensor_id BIGINT, reading_id BIGINT, us BIGINT, speed DOUBLE, prior_count BIGINT, prior_avg DOUBLE",
            "Append", "EventTime", initialState=segments.groupBy("sensor_id"))
        # pandas knows no difference between NaN and NULL; only a segment without readings has no mean
        mean = F.when(F.col("prior_count") > 0, F.coalesce("prior_avg", F.lit(math.nan)))
        drain.file_sink(alerts.withColumns({"ts": F.timestamp_micros("us"), "prior_avg": mean}).drop("us"), "alerts")

    rows = _readings(read_feed_stream(spark, source, FEED, job.max_files_per_trigger))
    run_live(spark, rows, [FEED], job, publish, delay_seconds, finish, distinct=False)
    live = spark.read.schema(ALERTS).parquet(job.out("alerts"))
    return live.unionByName(read_batches(spark, job.out("recorded"), ALERTS))


def live_speed_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    """Alerts of the whole feed in ``base``: its older half as recorded history, the rest as a stream."""
    table = read_table(spark, base, FEED)
    middle = table.agg(F.percentile_approx("reading_id", 0.5)).scalar()
    job = StreamJob(new_run_dir(spark, "live_speed_alerts"))
    return live_speed_alerts(spark, table_path(base, FEED), job, table.where(F.col("reading_id") <= middle), finish=True)
