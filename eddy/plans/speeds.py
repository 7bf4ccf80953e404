"""Speed-reading jobs: alerts, alert state, window statistics and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import parse_java_double
from eddy.operators import alerts
from eddy.operators.running import order_bucket, running_max_before, time_bucket, with_previous
from eddy.operators.windows import windowed_agg
from eddy.sources import read_table, small_tasks

ALERT_COLUMNS = ["reading_id", "speed", "exceeded", "prior_count", "prior_avg", "message"]
SENSOR_ALERT_COLUMNS = ["sensor_id", *ALERT_COLUMNS]


def readings(spark: SparkSession, base: str) -> DataFrame:
    """All rows whose line is a number: ``reading_id, sensor_id, ts, speed``.

    Redelivered copies are kept (the global jobs count them as readings).
    """
    df = read_table(small_tasks(spark), base, "speed_readings")
    return df.select("reading_id", "sensor_id", "ts", parse_java_double("line").alias("speed")).where(
        F.col("speed").isNotNull()
    )


def sensor_readings(spark: SparkSession, base: str, unique: bool = True) -> DataFrame:
    """Valid readings with a sensor; with ``unique`` each ``reading_id`` once.

    The alert jobs pass ``unique=False`` and drop copies inside the
    ``(sensor, id range)`` partitions their windows already use, which saves
    a shuffle on the reading id.
    """
    rows = readings(spark, base).where(F.col("sensor_id").isNotNull())
    return rows.dropDuplicates(["reading_id"]) if unique else rows


def speed_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One global alert stream in arrival order, copies counted as readings."""
    out = alerts.threshold_alerts(readings(spark, base), [], ["reading_id"])
    return out.select(*ALERT_COLUMNS)


def speed_alerts_integer_average(spark: SparkSession, base: str) -> DataFrame:
    """The global alert stream with a truncated integer sum and integer mean."""
    out = alerts.threshold_alerts_integer(readings(spark, base), [], ["reading_id"])
    return out.select(*ALERT_COLUMNS)


def speed_alerts_reduced(spark: SparkSession, base: str) -> DataFrame:
    """The global alert stream with the counter-and-reduced-sum wording."""
    out = alerts.threshold_alerts(readings(spark, base), [], ["reading_id"], thanks=alerts.THANKS_MESSAGE_REDUCED)
    return out.select(*ALERT_COLUMNS)


def speed_alerts_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Alerts kept per sensor, each reading once, in arrival order."""
    out = alerts.threshold_alerts(sensor_readings(spark, base, unique=False), ["sensor_id"], ["reading_id"], unique_by="reading_id")
    return out.select(*SENSOR_ALERT_COLUMNS)


def speed_alerts_integer_average_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Integer-arithmetic alerts kept per sensor."""
    out = alerts.threshold_alerts_integer(sensor_readings(spark, base, unique=False), ["sensor_id"], ["reading_id"],
                                           unique_by="reading_id")
    return out.select(*SENSOR_ALERT_COLUMNS)


def speed_alerts_reduced_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor alerts with the counter-and-reduced-sum wording."""
    out = alerts.threshold_alerts(
        sensor_readings(spark, base, unique=False), ["sensor_id"], ["reading_id"],
        thanks=alerts.THANKS_MESSAGE_REDUCED, unique_by="reading_id",
    )
    return out.select(*SENSOR_ALERT_COLUMNS)


def speed_alerts_event_time_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor alerts with readings in event-time order ``(ts, reading_id)``."""
    rows = sensor_readings(spark, base, unique=False).where(F.col("ts").isNotNull())
    out = alerts.threshold_alerts(rows, ["sensor_id"], ["ts", "reading_id"], bucket=time_bucket("ts", span_seconds=60), unique_by="reading_id")
    return out.select("sensor_id", "reading_id", "ts", "speed", "exceeded", "prior_count", "prior_avg", "message")


def speed_alert_state_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Final per-sensor state: readings, breaches and the open segment's count and mean."""
    return alerts.alert_state(sensor_readings(spark, base, unique=False), ["sensor_id"], ["reading_id"], unique_by="reading_id")


def speed_alert_segments(spark: SparkSession, base: str) -> DataFrame:
    """Closed alert segments per sensor: the readings each breach reported on."""
    out = alerts.alert_segments(sensor_readings(spark, base, unique=False), ["sensor_id"], "reading_id", unique_by="reading_id")
    return out.select(
        "sensor_id",
        "segment_no",
        F.col("first_id").alias("first_reading_id"),
        F.col("last_id").alias("last_reading_id"),
        "readings",
        F.col("mean").alias("mean_speed"),
        F.col("closed_by").alias("breach_reading_id"),
        F.col("closing_value").alias("breach_speed"),
    )


def tumbling_breach_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings, breaches and distinct sensors per 10-second tumbling window."""
    rows = readings(spark, base).where(F.col("ts").isNotNull()).dropDuplicates(["reading_id"])
    return windowed_agg(
        rows,
        [],
        [
            F.count(F.lit(1)).alias("readings"),
            F.count_if(alerts.is_breach("speed")).alias("breaches"),
            F.count_distinct("sensor_id").alias("sensors"),
        ],
        "10 seconds",
    )


def tumbling_speed_stats_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Reading count, top and mean speed per sensor per 10-second tumbling window."""
    rows = sensor_readings(spark, base).where(F.col("ts").isNotNull())
    out = windowed_agg(
        rows,
        ["sensor_id"],
        [F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"), F.avg("speed").alias("avg_speed")],
        "10 seconds",
    )
    return out.select("sensor_id", "window_start", "window_end", "readings", "max_speed", "avg_speed")


def approx_speed_quantiles_per_sensor(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile per sensor.

    ``percentile_approx`` keeps a mergeable summary per sensor with rank error
    at most ``n / accuracy``; NaN readings are left out, infinities kept.
    """
    rows = sensor_readings(spark, base).where(~F.isnan("speed"))
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "sensor_id", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def sensor_silences(spark: SparkSession, base: str, factor: float = 10.0) -> DataFrame:
    """Stretches in which a sensor sent nothing for over ``factor`` times its usual gap.

    The usual gap is the median time between a sensor's rows.  A sensor that
    never came back has an open silence (``silence_end`` NULL), measured up to
    the newest row of all sensors.  Lines are not parsed: a bad reading also
    shows a live sensor.
    """
    rows = read_table(spark, base, "speed_readings").where("sensor_id is not null and ts is not null")
    newest = rows.agg(F.max("ts")).scalar()
    rows = rows.select("reading_id", "sensor_id", "ts").dropDuplicates(["reading_id"])
    stepped = with_previous(rows, ["sensor_id"], ["ts"], ["ts"], time_bucket("ts", span_seconds=60))
    gaps = stepped.where("previous is not null").select(
        "sensor_id", F.col("previous.ts").alias("silence_start"), F.col("ts").alias("silence_end"))
    length = F.unix_micros("silence_end") - F.unix_micros("silence_start")
    # gaps add up to the feed's time span, so a sensor has few different ones and the exact median stays small
    usual = gaps.groupBy("sensor_id").agg(
        F.percentile(length, 0.5).alias("usual"), F.max("silence_end").alias("last"))
    inner = gaps.join(usual.select("sensor_id", "usual"), "sensor_id").withColumn("length", length)
    still = usual.select("sensor_id", F.col("last").alias("silence_start"), F.lit(None).cast("timestamp").alias("silence_end"),
                         "usual", (F.unix_micros(newest) - F.unix_micros("last")).alias("length"))
    return inner.unionByName(still).where(F.col("length") > factor * F.col("usual")).select(
        "sensor_id", "silence_start", "silence_end",
        (F.col("length") / 1e6).alias("silence_seconds"), (F.col("usual") / 1e6).alias("usual_gap_seconds"))


def late_arrivals(spark: SparkSession, base: str, delay_seconds: float = 600.0) -> DataFrame:
    """Readings whose time is more than ``delay_seconds`` behind the newest time seen before.

    The high mark is the greatest ``ts`` among rows with a smaller reading_id,
    computed as a bucketed running maximum over the global arrival order.
    """
    rows = (
        read_table(spark, base, "speed_readings")
        .where(F.col("ts").isNotNull())
        .select("reading_id", "sensor_id", "ts")
    )
    marked = running_max_before(rows, "reading_id", "ts", bucket=order_bucket("reading_id"), unique=True)
    lateness = (F.unix_micros("high_mark") - F.unix_micros("ts")) / F.lit(1e6)
    return marked.where(
        F.col("high_mark").isNotNull()
        & (F.unix_micros("ts") < F.unix_micros("high_mark") - F.lit(int(delay_seconds * 1e6)))
    ).select("reading_id", "sensor_id", "ts", "high_mark", lateness.alias("lateness_seconds"))

