"""Page-view jobs over view_lines (``page,seconds``) and session_lines
(``user,page,seconds``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import with_java_double_text
from eddy.operators import parse
from eddy.operators.running import count_windows, running_totals, time_bucket, with_previous
from eddy.operators.windows import sliding_sums, split_session_agg
from eddy.sources import read_table, tuple_text


def valid_views(spark: SparkSession, base: str) -> DataFrame:
    """Valid view lines: ``line_id, ts, page, seconds``."""
    df = parse.parse_view_line(read_table(spark, base, "view_lines"))
    return df.where("valid").select("line_id", "ts", "page", "seconds")


def valid_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Valid session lines: ``line_id, ts, user_key, page, view_time``."""
    df = parse.parse_session_line(read_table(spark, base, "session_lines"))
    return df.where("valid").select("line_id", "ts", "user_key", "page", "view_time")


def running_page_view_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running sum and count of view seconds per page, one row per valid line."""
    out = running_totals(valid_views(spark, base), ["page"], ["line_id"], "seconds", count_name="views", sum_name="total")
    return out.select("line_id", "page", "total", "views")


def running_page_view_average(spark: SparkSession, base: str) -> DataFrame:
    """Running mean of view seconds per page, one row per valid line."""
    t = running_page_view_totals(spark, base)
    return t.select("line_id", "page", (F.col("total") / F.col("views")).alias("average"))


def render_result_lines(spark: SparkSession, base: str) -> DataFrame:
    """Running page-view averages printed as ``(page,average)`` text lines."""
    avg = with_java_double_text(running_page_view_average(spark, base), "average", "average_text")
    return avg.select("line_id", tuple_text("page", "average_text").alias("text"))


def running_user_view_average(spark: SparkSession, base: str) -> DataFrame:
    """Running view count and mean view time per user over session_lines."""
    out = running_totals(valid_sessions(spark, base), ["user_key"], ["line_id"], "view_time", count_name="views", sum_name="__s")
    return out.select("line_id", "user_key", "views", (F.col("__s") / F.col("views")).alias("average"))


def final_page_view_averages(spark: SparkSession, base: str) -> DataFrame:
    """Total, count and mean view seconds per page over the whole feed."""
    return (
        valid_views(spark, base)
        .groupBy("page")
        .agg(F.sum("seconds").alias("total"), F.count(F.lit(1)).alias("views"))
        .withColumn("average", F.col("total") / F.col("views"))
    )


def view_value_every_third(spark: SparkSession, base: str) -> DataFrame:
    """Sum of view seconds over each consecutive group of three views per page."""
    out = count_windows(valid_views(spark, base), ["page"], ["line_id"], size=3, value="seconds")
    return out.select("page", "window_no", "total")


def sliding_page_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Views and view seconds per page over 30-second windows sliding every 5 seconds."""
    sums = {"views": F.lit(1), "total_seconds": F.col("seconds")}
    return sliding_sums(valid_views(spark, base), ["page"], sums, "30 seconds", "5 seconds")


def session_max_view_time(spark: SparkSession, base: str) -> DataFrame:
    """Longest view per user and page in each session closed by 10 seconds of silence."""
    return split_session_agg(valid_sessions(spark, base), ["user_key", "page"], [F.max("view_time").alias("max_view_time")])


def session_view_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-user sessions across pages: views, distinct pages, total and longest view."""
    rows = valid_sessions(spark, base).dropDuplicates(["line_id"])
    return split_session_agg(
        rows,
        ["user_key"],
        [
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("page").alias("pages"),
            F.sum("view_time").alias("total_view_time"),
            F.max("view_time").alias("max_view_time"),
        ],
    )


def page_flow(spark: SparkSession, base: str, gap_seconds: int = 10) -> DataFrame:
    """How visitors move through the site: steps from page to page inside sessions.

    A user's views more than ``gap_seconds`` apart belong to different
    sessions.  ``moves`` counts each step; sessions enter from NULL and leave
    to NULL.  ``share`` is the step's part of all moves from its page.
    """
    views = valid_sessions(spark, base).where("ts is not null").dropDuplicates(["line_id"])
    views = views.select("user_key", "ts", "line_id", "page")
    order = ["ts", "line_id"]
    steps = with_previous(views, ["user_key"], order, ["ts", "page"], time_bucket("ts", span_seconds=10))
    apart = F.unix_micros("ts") - F.unix_micros("previous.ts") > gap_seconds * 1_000_000

    def move(source: Column, target: Column) -> Column:
        return F.struct(source.cast("string").alias("from_page"), target.cast("string").alias("to_page"))

    page, before, outside = F.col("page"), F.col("previous.page"), F.lit(None)
    moves = F.when(F.col("previous").isNull(), F.array(move(outside, page))).when(
        apart, F.array(move(before, outside), move(outside, page))).otherwise(F.array(move(before, page)))
    last = views.groupBy("user_key").agg(F.max_by("page", F.struct(*order)).alias("page"))
    every = steps.select(F.inline(moves)).union(last.select("page", F.lit(None).cast("string")))
    counts = every.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    totals = counts.groupBy(F.col("from_page").alias("source")).agg(F.sum("moves").alias("total"))
    return counts.join(totals, F.col("from_page").eqNullSafe(F.col("source"))).select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("total")).alias("share"))


def approx_distinct_users_per_page(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Views per page (exact) and a HyperLogLog++ estimate of distinct users."""
    return valid_sessions(spark, base).groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("user_key", rsd).cast("bigint").alias("users"),
    )
