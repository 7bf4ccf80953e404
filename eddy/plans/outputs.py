"""Batch jobs run to their outputs: each writes its result table, its text
lines where the job prints lines, and its rejected input lines, then returns
the written result.  The plain plan functions stay in their own modules for
composing; these are the runnable jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import with_java_double_text
from eddy.operators import parse
from eddy.plans import language_model, messages, parsing, speeds, views, words
from eddy.plans.parsing import quarantine
from eddy.plans.publish import publish
from eddy.sources import read_table
from eddy.streaming.runner import new_run_dir


def _message_text(df: DataFrame) -> DataFrame:
    return df.select("message")


def _rejected_views(spark: SparkSession, base: str) -> DataFrame:
    return quarantine(parse.parse_view_line(read_table(spark, base, "view_lines")), "line_id")


def view_line_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Parsed view lines; invalid lines with their id go to the quarantine."""
    return publish(spark, "view_line_parsing", parsing.view_line_parsing(spark, base),
                   quarantine=_rejected_views(spark, base))


def session_line_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Parsed session lines; invalid lines with their id go to the quarantine."""
    bad = quarantine(parse.parse_session_line(read_table(spark, base, "session_lines")), "line_id")
    return publish(spark, "session_line_parsing", parsing.session_line_parsing(spark, base), quarantine=bad)


def name_detail_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Parsed salary and department lines; invalid ones with source and id quarantined."""
    bad = quarantine(parsing.name_detail_lines(spark, base), "line_id", "source")
    return publish(spark, "name_detail_parsing", parsing.name_detail_parsing(spark, base), quarantine=bad)


def speed_reading_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Parsed speed readings; lines that are not numbers quarantined with their id."""
    bad = quarantine(parse.parse_number(read_table(spark, base, "speed_readings"), out="speed"), "reading_id")
    return publish(spark, "speed_reading_parsing", parsing.speed_reading_parsing(spark, base), quarantine=bad)


def message_language(spark: SparkSession, base: str) -> DataFrame:
    """Language per valid message; lines that are not JSON quarantined with msg_id."""
    bad = quarantine(parsing.languages(spark, base), "msg_id")
    return publish(spark, "message_language", parsing.message_language(spark, base), quarantine=bad)


def running_word_count(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running word counts, also printed as ``(word,count)`` lines."""
    return publish(spark, "running_word_count", words.running_word_count(spark, base),
                   text=lambda d: d.select(F.concat(F.lit("("), "word", F.lit(","), F.col("count").cast("string"), F.lit(")"))), run_dir=run_dir)


def word_count_every_third(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Completed groups of three occurrences, also printed as ``word: count`` lines."""
    return publish(spark, "word_count_every_third", words.word_count_every_third(spark, base),
                   text=lambda d: d.select(F.concat("word", F.lit(": "), F.col("count").cast("string"))), run_dir=run_dir)


def _average_text(d: DataFrame) -> DataFrame:
    t = with_java_double_text(d, "average", "average_text")
    return t.select(F.concat(F.lit("("), "page", F.lit(","), "average_text", F.lit(")")))


def running_page_view_average(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Running page averages, printed as ``(page,average)``; invalid lines kept apart."""
    return publish(spark, "running_page_view_average", views.running_page_view_average(spark, base),
                   text=_average_text, quarantine=_rejected_views(spark, base), run_dir=run_dir)


def render_result_lines(spark: SparkSession, base: str) -> DataFrame:
    """The running averages as text lines, written as plain text files."""
    return publish(spark, "render_result_lines", views.render_result_lines(spark, base),
                   text=lambda d: d.select("text"))


def speed_alerts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Global alerts, each message also written as a text line."""
    return publish(spark, "speed_alerts", speeds.speed_alerts(spark, base), text=_message_text, run_dir=run_dir)


def speed_alerts_integer_average(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Integer-average alerts, each message also written as a text line."""
    return publish(spark, "speed_alerts_integer_average", speeds.speed_alerts_integer_average(spark, base),
                   text=_message_text, run_dir=run_dir)


def speed_alerts_reduced(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Reduced-state alerts, each message also written as a text line."""
    return publish(spark, "speed_alerts_reduced", speeds.speed_alerts_reduced(spark, base), text=_message_text, run_dir=run_dir)


def speed_alerts_per_sensor(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Alerts per sensor, each message also written as a text line."""
    return publish(spark, "speed_alerts_per_sensor", speeds.speed_alerts_per_sensor(spark, base), text=_message_text,
                   run_dir=run_dir)


def session_max_view_time(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Longest view per session, written once each."""
    return publish(spark, "session_max_view_time", views.session_max_view_time(spark, base), run_dir=run_dir)


def language_count_with_lateness_bound(spark: SparkSession, base: str, delay_seconds: float = 600.0) -> DataFrame:
    """Language counts leaving out late messages; the late rows go to a side output."""
    marked = messages.on_time_messages(spark, base, delay_seconds)
    late = marked.where("late").select("msg_id", "ts", "high_mark", "line")
    return publish(spark, "language_count_with_lateness_bound",
                   messages.language_count_with_lateness_bound(spark, base, delay_seconds), quarantine=late)


def unknown_language_guess(spark: SparkSession, base: str) -> DataFrame:
    """Language predictions written as a table beside the saved model."""
    folder = new_run_dir(spark, "unknown_language_guess")
    predictions = language_model.unknown_language_guess(spark, base, model_dir=f"{folder}/model")
    return publish(spark, "unknown_language_guess", predictions, run_dir=folder)
