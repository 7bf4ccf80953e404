"""Live jobs over the feeds whose windows, joins and sessions close once.

Each takes the locations of its feeds and a :class:`StreamJob` and returns
what is published so far.  Calling it again with the same run folder goes on
from there.  ``finish`` declares the feeds ended and publishes what is open;
the ``*_query`` functions read whole tables that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import parse
from eddy.operators.combine import union_streams
from eddy.plans.messages import with_validity
from eddy.sources import ID_COLUMN, read_feed_stream, table_path
from eddy.streaming.jobs import StreamJob
from eddy.streaming.live import DELAY_SECONDS, late_rows, run_live
from eddy.streaming.runner import new_run_dir


def _feed(spark: SparkSession, sources: dict[str, str], name: str, job: StreamJob) -> DataFrame:
    rows = read_feed_stream(spark, sources[name], name, job.max_files_per_trigger)
    return rows.withColumn("feed", F.lit(name)).withColumnRenamed(ID_COLUMN[name], "id")


def _tables(base: str, *names: str) -> dict[str, str]:
    return {name: table_path(base, name) for name in names}


# ------------------------------------------------------------ feed volume

MINUTE_SCHEMA = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP, rows BIGINT, rejected BIGINT"


def feed_volume(spark: SparkSession, sources: dict[str, str], job: StreamJob, delay_seconds: float = DELAY_SECONDS,
                finish: bool = False) -> DataFrame:
    """Rows and rejected lines of every feed and minute; each minute is published once, when it closes.

    ``sources`` maps feed names to their locations.  Minutes without rows are
    part of the result, from a feed's first minute to its last.  ``late_rows``
    counts the rows in the side table ``late``, which no minute waited for.
    """
    parts = [
        with_validity(name, _feed(spark, sources, name, job)).select(
            "feed", "id", "ts", F.lit(1).cast("bigint").alias("rows"),
            F.when(F.col("line").isNull() | ~F.col("valid"), 1).otherwise(0).cast("bigint").alias("rejected"), F.lit(True).alias("kept"))
        for name in sources
    ]
    minute_of_feed = ["feed", F.window("ts", "1 minute").alias("w")]
    sums = [F.sum(c).alias(c) for c in ("rows", "rejected")]

    def by_minute(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*minute_of_feed).agg(F.max("id").alias("id"), F.max("ts").alias("ts"), *sums)

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        counts = union_streams(*admitted.values()).groupBy(*minute_of_feed).agg(*sums)
        drain.file_sink(counts.select("feed", "w.start", "w.end", "rows", "rejected").toDF(
            "feed", "window_start", "window_end", "rows", "rejected"), "minutes")

    run_live(spark, union_streams(*parts), list(sources), job, publish, delay_seconds, finish, condense=by_minute)
    late = late_rows(spark, job, "feed STRING, ts TIMESTAMP").groupBy(
        "feed", F.date_trunc("minute", "ts").alias("window_start")).agg(F.count(F.lit(1)).alias("late_rows"))
    closed = spark.read.schema(MINUTE_SCHEMA).parquet(job.out("minutes")).drop("window_end")
    known = closed.join(late, ["feed", "window_start"], "full")
    minute = F.expr("INTERVAL 1 MINUTE")
    span = known.groupBy("feed").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    minutes = span.select("feed", F.explode(F.sequence("first", "last", minute)).alias("window_start"))
    return minutes.join(known, ["feed", "window_start"], "left").select(
        "feed", "window_start", (F.col("window_start") + minute).alias("window_end"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "rejected", "late_rows")])


def feed_volume_query(spark: SparkSession, base: str) -> DataFrame:
    """The volume of all feeds in ``base``, read as streams to their end."""
    return feed_volume(spark, _tables(base, *ID_COLUMN), StreamJob(new_run_dir(spark, "feed_volume")), finish=True)


# ------------------------------------------------- salaries and departments

RECONCILED_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, name STRING, salary_line_id BIGINT, salary STRING, "
    "dept_line_id BIGINT, dept STRING"
)


def reconciled_staff_lines(spark: SparkSession, sources: dict[str, str], job: StreamJob,
                           delay_seconds: float = DELAY_SECONDS, finish: bool = False) -> DataFrame:
    """Salary and department lines of the same name and 30-second window, and the lines left alone.

    Pairs are published at once; a line without a counterpart follows with
    NULLs in the other feed's columns when its window closes, which also frees
    its rows.  Late lines match nothing; they go to the side table ``late``.
    """
    names = ("salary_lines", "dept_lines")
    parts = [
        parse.parse_name_detail(_feed(spark, sources, name, job)).select(
            "feed", "id", "ts", "name", "detail", F.col("valid").alias("kept"))
        for name in names
    ]

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        sides = [
            admitted[name].select(
                F.window("ts", "30 seconds").alias("w"), "name", F.col("id").alias(f"{kind}_line_id"), F.col("detail").alias(kind))
            for name, kind in zip(names, ("salary", "dept"))
        ]
        joined = sides[0].join(sides[1], ["w", "name"], "full")
        drain.file_sink(joined.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name",
            "salary_line_id", "salary", "dept_line_id", "dept"), "reconciled")

    run_live(spark, union_streams(*parts), list(names), job, publish, delay_seconds, finish)
    return spark.read.schema(RECONCILED_SCHEMA).parquet(job.out("reconciled"))


def unmatched_staff_lines(reconciled: DataFrame) -> DataFrame:
    """The lines of :func:`reconciled_staff_lines` that found no counterpart."""
    salary = F.col("dept_line_id").isNull()

    def own(of_salary: F.Column, of_dept: F.Column) -> F.Column:
        return F.when(salary, of_salary).otherwise(of_dept)

    return reconciled.where(salary | F.col("salary_line_id").isNull()).select(
        own(F.lit("salary_lines"), F.lit("dept_lines")).alias("feed"),
        own(F.col("salary_line_id"), F.col("dept_line_id")).alias("line_id"), "window_start", "window_end",
        "name", own(F.col("salary"), F.col("dept")).alias("detail"))


def unmatched_staff_lines_query(spark: SparkSession, base: str) -> DataFrame:
    """Lines of both staff feeds in ``base`` without a counterpart."""
    job = StreamJob(new_run_dir(spark, "unmatched_staff_lines"))
    return unmatched_staff_lines(reconciled_staff_lines(spark, _tables(base, "salary_lines", "dept_lines"), job, finish=True))


# ---------------------------------------------------------- abandoned carts

CART_SCHEMA = "user_key STRING, session_start TIMESTAMP, session_end TIMESTAMP, cart_ts TIMESTAMP, views BIGINT"


def abandoned_carts(spark: SparkSession, source: str, job: StreamJob, delay_seconds: float = DELAY_SECONDS,
                    gap: str = "10 seconds", finish: bool = False) -> DataFrame:
    """Browsing sessions that saw the cart and no checkout after it, each published when it ends.

    Views of a user more than ``gap`` apart belong to different sessions; a
    view that arrives between two open sessions joins them.
    """
    rows = parse.parse_session_line(_feed(spark, {"session_lines": source}, "session_lines", job)).select(
        "feed", "id", "ts", "user_key", "page", F.col("valid").alias("kept"))

    def last(page: str) -> F.Column:
        return F.max(F.when(F.col("page") == page, F.struct("ts", "id")))

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        sessions = admitted["session_lines"].groupBy("user_key", F.session_window("ts", gap).alias("s")).agg(
            last("cart").alias("cart"), last("checkout").alias("checkout"), F.count(F.lit(1)).alias("views"))
        left = sessions.where(F.col("cart").isNotNull() & (F.col("checkout").isNull() | (F.col("checkout") < F.col("cart"))))
        drain.file_sink(left.select("user_key", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                                    F.col("cart.ts").alias("cart_ts"), "views"), "carts")

    run_live(spark, rows, ["session_lines"], job, publish, delay_seconds, finish)
    return spark.read.schema(CART_SCHEMA).parquet(job.out("carts"))


def abandoned_carts_query(spark: SparkSession, base: str) -> DataFrame:
    """Abandoned carts of the whole session feed in ``base``."""
    return abandoned_carts(spark, table_path(base, "session_lines"), StreamJob(new_run_dir(spark, "abandoned_carts")), finish=True)


# ---------------------------------------------------- messages per language

LANGUAGE_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, lang STRING, messages BIGINT"


def live_language_count(spark: SparkSession, source: str, job: StreamJob, delay_seconds: float = DELAY_SECONDS,
                        size: str = "10 seconds", finish: bool = False) -> DataFrame:
    """Messages per language and window; each window is published once, when it closes.

    A message counts once, however often it is delivered, and only if its line
    is JSON.  ``late_messages`` counts those in the side table ``late``, which
    came after their window could wait for them.
    """
    rows = parse.message_language(_feed(spark, {"feed_messages": source}, "feed_messages", job)).select(
        "feed", "id", "ts", "lang", F.col("valid").alias("kept"))
    keys = [F.window("ts", size).alias("w"), "lang"]

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        counts = admitted["feed_messages"].groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"))
        drain.file_sink(counts.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lang", "messages"), "languages")

    run_live(spark, rows, ["feed_messages"], job, publish, delay_seconds, finish)
    late = late_rows(spark, job, "ts TIMESTAMP, lang STRING").groupBy(*keys).agg(F.count(F.lit(1)).alias("late_messages"))
    late = late.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lang", "late_messages")
    closed = spark.read.schema(LANGUAGE_SCHEMA).parquet(job.out("languages"))
    return closed.join(late, ["window_start", "window_end", "lang"], "full").select(
        "window_start", "window_end", "lang", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "late_messages")])


def live_language_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Messages per language over the whole message feed in ``base``."""
    job = StreamJob(new_run_dir(spark, "live_language_count"))
    return live_language_count(spark, table_path(base, "feed_messages"), job, finish=True)


# --------------------------------------------------------- browsing sessions

SESSION_SCHEMA = (
    "user_key STRING, session_start TIMESTAMP, session_end TIMESTAMP, views BIGINT, max_view_time DOUBLE, longest_page STRING"
)


def live_session_summary(spark: SparkSession, source: str, job: StreamJob, delay_seconds: float = DELAY_SECONDS,
                         gap: str = "10 seconds", finish: bool = False) -> DataFrame:
    """Views and longest view of each user's browsing sessions, published once when a session ends.

    Views more than ``gap`` apart belong to different sessions, and a view that
    arrives between two open sessions joins them.  Of equally long views the
    last one names ``longest_page``; NaN counts as longer than any number.
    """
    rows = parse.parse_session_line(_feed(spark, {"session_lines": source}, "session_lines", job)).select(
        "feed", "id", "ts", "user_key", "page", "view_time", F.col("valid").alias("kept"))

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        sessions = admitted["session_lines"].groupBy("user_key", F.session_window("ts", gap).alias("s")).agg(
            F.count(F.lit(1)).alias("views"), F.max(F.struct("view_time", "ts", "id", "page")).alias("longest"))
        drain.file_sink(sessions.select(
            "user_key", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "views",
            F.col("longest.view_time").alias("max_view_time"), F.col("longest.page").alias("longest_page")), "sessions")

    run_live(spark, rows, ["session_lines"], job, publish, delay_seconds, finish)
    return spark.read.schema(SESSION_SCHEMA).parquet(job.out("sessions"))


def live_session_summary_query(spark: SparkSession, base: str) -> DataFrame:
    """Browsing sessions of the whole session feed in ``base``."""
    job = StreamJob(new_run_dir(spark, "live_session_summary"))
    return live_session_summary(spark, table_path(base, "session_lines"), job, finish=True)
