"""Jobs over JSON feed messages, the salary/department join, the merged
line feed and the per-feed data-quality tally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions import allow_duplicate_keys, is_object, member_as_text, parse_java_double, parse_json, typed_member
from eddy.operators import parse
from eddy.operators.combine import tumbling_window_join, union_streams
from eddy.operators.running import order_bucket, running_max_before, running_totals
from eddy.operators.windows import sliding_sums, windowed_agg
from eddy.plans.parsing import languages, name_detail_lines
from eddy.sources import ID_COLUMN, read_table, small_tasks


def _lang_counts(df: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    if slide:
        return sliding_sums(df.where("valid"), ["lang"], {"count": F.lit(1)}, size, slide)
    return windowed_agg(df.where("valid"), ["lang"], [F.count(F.lit(1)).alias("count")], size)


def language_count_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages per language per 10-second tumbling window."""
    return _lang_counts(languages(spark, base), "10 seconds")


def language_count_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages per language per 30-second window sliding every 5 seconds."""
    return _lang_counts(languages(spark, base), "30 seconds", "5 seconds")


def on_time_messages(spark: SparkSession, base: str, delay_seconds: float = 600.0) -> DataFrame:
    """Messages (each msg_id once, non-NULL ts) with ``late``: ts more than the
    delay behind the greatest ts of any earlier msg_id."""
    rows = languages(spark, base).where(F.col("ts").isNotNull())
    marked = running_max_before(rows, "msg_id", "ts", bucket=order_bucket("msg_id"), unique=True)
    late = F.coalesce(
        F.unix_micros("ts") < F.unix_micros("high_mark") - F.lit(int(delay_seconds * 1e6)), F.lit(False)
    )
    return marked.withColumn("late", late)


def language_count_with_lateness_bound(spark: SparkSession, base: str, delay_seconds: float = 600.0) -> DataFrame:
    """Language counts per 10-second window leaving out messages that arrive too late."""
    rows = on_time_messages(spark, base, delay_seconds).where(~F.col("late"))
    return _lang_counts(rows, "10 seconds")


def salary_department_join(spark: SparkSession, base: str) -> DataFrame:
    """Salary rows joined to department rows of the same name in the same 30-second window."""
    rows = name_detail_lines(spark, base).where("valid")
    sal = rows.where(F.col("source") == "salary").select("name", F.col("detail").alias("salary"), "ts")
    dep = rows.where(F.col("source") == "dept").select("name", F.col("detail").alias("dept"), "ts")
    return tumbling_window_join(sal, dep, "name", "salary", "dept", "30 seconds")


def merged_line_streams(spark: SparkSession, base: str) -> DataFrame:
    """Every row of word_lines and number_lines, tagged with its source."""
    def tagged(name: str) -> DataFrame:
        return read_table(spark, base, name).select(F.lit(name).alias("source"), "line_id", "ts", "line")

    return union_streams(tagged("word_lines"), tagged("number_lines"))


def invalid_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, redelivered copies, NULL lines, NULL times and rejected lines per feed."""
    parts = []
    for name in ID_COLUMN:
        df = read_table(spark, base, name)
        parts.append(_tally(name, df))
    return union_streams(*parts)


def with_validity(name: str, df: DataFrame) -> DataFrame:
    """Add ``valid``: whether the job of feed ``name`` accepts the line."""
    if name in ("speed_readings", "number_lines"):
        return df.withColumn("valid", parse_java_double("line").isNotNull())
    if name == "view_lines":
        return parse.parse_view_line(df)
    if name == "session_lines":
        return parse.parse_session_line(df)
    if name in ("salary_lines", "dept_lines"):
        return parse.parse_name_detail(df)
    if name == "feed_messages":
        allow_duplicate_keys(df.sparkSession)
        return parse.message_language(df)
    return df.withColumn("valid", F.lit(True))


def _tally(name: str, df: DataFrame) -> DataFrame:
    id_col = ID_COLUMN[name]
    checked = with_validity(name, df)
    invalid = F.col("line").isNotNull() & ~F.col("valid")
    return checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(id_col).alias("__ids"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(invalid).alias("invalid"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        (F.col("rows") - F.col("__ids")).alias("copies"),
        "null_lines",
        "null_ts",
        "invalid",
    )


def department_payroll(spark: SparkSession, base: str) -> DataFrame:
    """People and salaries per department, each person with the latest news of both feeds.

    A later line replaces an earlier one by send time, so a late arrival never
    overrides newer news.  People with a salary but no department form a row of
    their own with ``dept`` NULL.
    """
    def latest(table: str, detail: Column, out: str) -> DataFrame:
        rows = parse.parse_name_detail(read_table(spark, base, table)).where("valid and ts is not null")
        rows = rows.select("name", "ts", "line_id", detail.alias(out)).where(F.col(out).isNotNull())
        return rows.groupBy("name").agg(F.max_by(out, F.struct("ts", "line_id")).alias(out))

    salaries = latest("salary_lines", parse_java_double("detail"), "salary")
    depts = latest("dept_lines", F.nullif("detail", F.lit("")), "dept")
    return salaries.join(depts, "name", "left").groupBy("dept").agg(
        F.count(F.lit(1)).alias("people"), F.sum("salary").alias("total_salary"), F.avg("salary").alias("average_salary"))


_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"


def trending_words(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` words per language and hour whose use rose most against the hour before.

    ``messages`` counts the messages that hold the word, however often each
    does; ``rise`` is the difference to the hour before.  The feed's first hour
    has nothing to compare with and gives no rows.
    """
    allow_duplicate_keys(spark)
    parsed = parse_json("line")
    found = read_table(spark, base, "feed_messages").where(F.col("ts").isNotNull() & is_object(parsed)).select(
        "msg_id", "ts", member_as_text(parsed, "$.lang").alias("lang"),
        typed_member(parsed, "$.text", "string", "string").alias("text")).where("text is not null")
    first = found.agg(F.min("ts")).scalar()
    pieces = F.split("text", r"\p{IsWhite_Space}+")
    inner = f"(?s){_WORD_CHARACTER}(?:.*{_WORD_CHARACTER})?"
    words = F.array_distinct(F.transform(pieces, lambda w: F.lower(F.regexp_extract(w, inner, 0))))
    used = found.dropDuplicates(["msg_id"]).select("ts", "lang", F.explode(words).alias("word")).where("word <> ''")
    counts = windowed_agg(used, ["lang", "word"], [F.count(F.lit(1)).alias("messages")], "1 hour")
    history = Window.partitionBy("lang", "word").orderBy("window_start")
    before = F.when(F.lag("window_end").over(history) == F.col("window_start"), F.lag("messages").over(history))
    risen = counts.withColumn("rise", F.col("messages") - F.coalesce(before, F.lit(0)))
    risen = risen.where((F.col("rise") > 0) & (F.col("window_start") > first))
    best = Window.partitionBy("window_start", "lang").orderBy(F.desc("rise"), F.desc("messages"), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "window_start", "window_end", "lang", "rank", "word", "messages", "rise")


def feed_arrival_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """How far each feed's event times trail the newest time seen before, to choose lateness bounds.

    The quantiles are delays that occur: at least that part of the rows has
    the delay or less.  A feed without rows gives 0 rows and NULL quantiles.
    """
    spark = small_tasks(spark)
    delays = []
    for name, id_col in ID_COLUMN.items():
        rows = read_table(spark, base, name).where("ts is not null").select(id_col, "ts")
        marked = running_max_before(rows, id_col, "ts", unique=True)
        behind = F.coalesce(F.unix_micros("high_mark") - F.unix_micros("ts"), F.lit(0))
        delays.append(marked.select(F.lit(name).alias("feed"), F.greatest(behind, F.lit(0)).alias("delay")))
    counts = union_streams(*delays).groupBy("feed", "delay").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["feed"], ["delay"], "n", bucket=order_bucket("delay", span=1 << 20), sum_name="upto")
    totals = counts.groupBy("feed").agg(F.sum("n").alias("rows"), F.sum(F.expr("if(delay > 0, n, 0)")).alias("late_rows"))
    ranked = ranked.join(totals, "feed")

    def quantile(name: str, thousandths: int) -> Column:
        enough = F.col("upto") * 1000 >= F.col("rows") * thousandths
        return (F.min(F.when(enough, F.col("delay"))) / 1e6).alias(name)

    found = ranked.groupBy("feed").agg(
        F.first("rows").alias("rows"), F.first("late_rows").alias("late_rows"), quantile("p50", 500),
        quantile("p90", 900), quantile("p99", 990), quantile("p999", 999), (F.max("delay") / 1e6).alias("max_delay"))
    feeds = spark.createDataFrame([(name,) for name in ID_COLUMN], "feed string")
    return feeds.join(found, "feed", "left").fillna(0, ["rows", "late_rows"])
