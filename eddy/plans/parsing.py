"""Parsing jobs: each feed's lines into typed, validated rows.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the feed tables, and returns a DataFrame.  Invalid lines stay visible through
a ``valid`` column (or are left out, for filters) so that callers can route
them to a quarantine with :func:`eddy.plans.parsing.quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import allow_duplicate_keys, parse_java_double, round_half_up
from eddy.operators import parse
from eddy.sources import read_table


def quarantine(parsed: DataFrame, id_col: str, *extra: str) -> DataFrame:
    """Rows a parser rejected, with their id (and ``extra`` columns) and raw line."""
    return parsed.where(~F.col("valid")).select(*extra, id_col, "line")


def numbers(spark: SparkSession, base: str) -> DataFrame:
    """number_lines with ``value``: the line read as a Java double, or NULL."""
    return read_table(spark, base, "number_lines").withColumn("value", parse_java_double("line"))


def numeric_line_filter(spark: SparkSession, base: str) -> DataFrame:
    """Lines of number_lines that are numbers, passed through untrimmed."""
    return numbers(spark, base).where(F.col("value").isNotNull()).select("line_id", "line")


def numeric_line_rounding(spark: SparkSession, base: str) -> DataFrame:
    """Each numeric line rounded to the nearest BIGINT, halves toward +infinity."""
    return numbers(spark, base).where(F.col("value").isNotNull()).select(
        "line_id", round_half_up("value").alias("value")
    )


def view_line_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Every view_lines row as ``page,seconds`` with its validity."""
    df = parse.parse_view_line(read_table(spark, base, "view_lines"))
    return df.select("line_id", "valid", "page", "seconds", "views")


def session_line_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Every session_lines row as ``user,page,seconds`` with its validity."""
    df = parse.parse_session_line(read_table(spark, base, "session_lines"))
    return df.select("line_id", "ts", "valid", "user_key", "page", "view_time")


def name_detail_lines(spark: SparkSession, base: str) -> DataFrame:
    """salary_lines and dept_lines parsed alike, tagged by ``source``."""
    sal = read_table(spark, base, "salary_lines").withColumn("source", F.lit("salary"))
    dep = read_table(spark, base, "dept_lines").withColumn("source", F.lit("dept"))
    return parse.parse_name_detail(sal.unionByName(dep))


def name_detail_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Every salary and department line as ``name detail`` with its validity."""
    return name_detail_lines(spark, base).select("source", "line_id", "ts", "valid", "name", "detail")


def speed_reading_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Every speed reading with its line read as a double (NULL when not a number)."""
    df = parse.parse_number(read_table(spark, base, "speed_readings"), out="speed")
    return df.select("reading_id", "sensor_id", "ts", "valid", "speed")


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Space-separated tokens of every word line, untrimmed, with positions."""
    return parse.tokens(read_table(spark, base, "word_lines")).select("line_id", "pos", "word")


def trimmed_line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens as in :func:`line_tokens`, each stripped of edge controls and spaces."""
    return parse.tokens(read_table(spark, base, "word_lines"), trimmed=True).select("line_id", "pos", "word")


def languages(spark: SparkSession, base: str) -> DataFrame:
    """feed_messages with ``valid`` (JSON) and ``lang`` (top-level member or 'unknown')."""
    allow_duplicate_keys(spark)
    return parse.message_language(read_table(spark, base, "feed_messages"))


def message_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of each valid JSON message; invalid lines go to :func:`quarantine`."""
    return languages(spark, base).where("valid").select("msg_id", "ts", "lang")
