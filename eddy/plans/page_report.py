"""The hourly page view report, kept up to date from one delivery of the feed to the next.

Valid lines are stored by the hour they belong to.  A delivery recomputes only
the hours that it brings lines for, and writes these as a new version; totals
over hours and pages are added up from the newest version of every hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import parse
from eddy.sources import read_table
from eddy.streaming.runner import new_run_dir, read_attempts, write_batch

LINES = "line_id BIGINT, page STRING, seconds DOUBLE, hour BIGINT"
HOURS = "hour BIGINT, page STRING, views BIGINT, total_seconds DOUBLE"


def add_delivery(spark: SparkSession, rows: DataFrame, folder: str, number: int) -> list[int]:
    """Take in rows of ``view_lines``; returns the hours updated, counted from the epoch.

    Deliveries are numbered upwards.  Lines may come in any order and again in
    later deliveries; each ``line_id`` counts once.  A delivery that failed can
    be added again under its number.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).cast("bigint")
    valid = parse.parse_view_line(rows.where(F.col("ts").isNotNull())).where("valid")
    write_batch(valid.select("line_id", "page", "seconds", hour.alias("hour")), f"{folder}/lines", number, by=["hour"])
    lines = read_attempts(spark, f"{folder}/lines", LINES)
    touched = [r.hour for r in lines.where(F.col("batch_id") == number).select("hour").distinct().collect()]
    counted = lines.where(F.col("hour").isin(touched)).dropDuplicates(["hour", "line_id"]).groupBy("hour", "page").agg(
        F.count(F.lit(1)).alias("views"), F.sum("seconds").alias("total_seconds"))
    write_batch(counted, f"{folder}/hours", number)
    return sorted(touched)


def page_view_report(spark: SparkSession, folder: str) -> DataFrame:
    """Views and seconds per hour and page, with totals per hour, per page (``hour_start`` NULL) and over all."""
    written = read_attempts(spark, f"{folder}/hours", HOURS).withColumn("version", F.struct("batch_id", "attempt"))
    newest = written.groupBy("hour").agg(F.max("version").alias("version"))
    current = written.join(newest, ["hour", "version"])
    start = F.timestamp_seconds(F.col("hour") * 3600)
    totals = current.select(start.alias("hour_start"), "page", "views", "total_seconds").cube("hour_start", "page").agg(
        F.sum("views").alias("views"), F.sum("total_seconds").alias("total_seconds"))
    return totals.where("views > 0").withColumn("average_seconds", F.col("total_seconds") / F.col("views"))


def page_view_report_query(spark: SparkSession, base: str, deliveries: int = 4) -> DataFrame:
    """The report over the whole feed in ``base``, taken in by ranges of line ids."""
    rows = read_table(spark, base, "view_lines")
    shares = [k / deliveries for k in range(1, deliveries)]
    borders = rows.agg(F.percentile_approx("line_id", shares)).first()[0]
    part = F.lit(0)
    for border in borders or []:
        part = part + (F.col("line_id") > border).cast("int")
    folder = new_run_dir(spark, "page_view_report")
    for number in range(deliveries):
        add_delivery(spark, rows.where(part == number), folder, number)
    return page_view_report(spark, folder)
