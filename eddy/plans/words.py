"""Word-count jobs over the chat line feed (word_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions import split_fields
from eddy.operators import parse
from eddy.operators.running import count_windows, running_totals
from eddy.operators.windows import sliding_sums, split_session_agg, windowed_agg
from eddy.sources import read_table, small_tasks

WORD_ORDER = ["line_id", "pos"]


def word_tokens(spark: SparkSession, base: str, trimmed: bool = False) -> DataFrame:
    """Tokens of word_lines with ``line_id, channel, ts, pos, word``."""
    return parse.tokens(read_table(spark, base, "word_lines"), trimmed=trimmed)


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count per word, one row per token in ``(line_id, pos)`` order."""
    toks = word_tokens(spark, base).select("line_id", "pos", "word")
    out = running_totals(toks, ["word"], WORD_ORDER, count_name="count")
    return out.select("line_id", "pos", "word", "count")


def final_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total tokens per word over the whole feed."""
    return word_tokens(spark, base).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_every_third(spark: SparkSession, base: str) -> DataFrame:
    """One row each time a word completes a group of three occurrences."""
    toks = word_tokens(spark, base).select("line_id", "pos", "word")
    return count_windows(toks, ["word"], WORD_ORDER, size=3).select("word", "window_no", "count")


def _windowed_words(spark: SparkSession, base: str, size: str, slide: str | None, per_channel: bool = False):
    # dealt out first, as a file is only cut between its row groups and a line may hold thousands of words
    lines = read_table(small_tasks(spark), base, "word_lines").repartition("line_id")
    toks = parse.tokens(lines, trimmed=True)
    keys = ["channel", "word"] if per_channel else ["word"]
    if slide:
        return sliding_sums(toks, keys, {"count": F.lit(1)}, size, slide)
    return windowed_agg(toks, keys, [F.count(F.lit(1)).alias("count")], size, slide)


def sliding_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed-token counts per 30-second window sliding every 5 seconds."""
    return _windowed_words(spark, base, "30 seconds", "5 seconds")


def tumbling_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed-token counts per 10-second tumbling window."""
    return _windowed_words(spark, base, "10 seconds", None)


def sliding_word_count_per_channel(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed-token counts per channel and 30-second window sliding every 5 seconds."""
    out = _windowed_words(spark, base, "30 seconds", "5 seconds", per_channel=True)
    return out.select("window_start", "window_end", "channel", "word", "count")


def approx_distinct_words_per_window(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty words per 10-second window.

    Sketches merge map-side, so memory per window stays fixed however many
    words it holds.
    """
    toks = word_tokens(spark, base, trimmed=True).where(F.col("word") != "")
    out = windowed_agg(toks, [], [F.approx_count_distinct("word", rsd).alias("distinct_words")], "10 seconds")
    return out.select("window_start", "window_end", F.col("distinct_words").cast("bigint"))


def approx_top_words_sliding(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words per 30-second window sliding every 5 seconds.

    Counts are taken per window and word with partial aggregation before the
    shuffle, then ranked within each window; the listed counts are exact,
    which meets any count-error bound.
    """
    toks = word_tokens(spark, base, trimmed=True).where(F.col("word") != "")
    counts = sliding_sums(toks, ["word"], {"approx_count": F.lit(1)}, "30 seconds", "5 seconds")
    w = Window.partitionBy("window_start").orderBy(F.col("approx_count").desc(), F.col("word"))
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def channel_session_activity(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of messages per channel, closed by 60 seconds of silence.

    Shows when a channel is alive: messages and tokens of each session.  Empty
    and blank lines are messages too; redelivered copies count once.
    """
    rows = read_table(spark, base, "word_lines").where("channel is not null and ts is not null and line is not null")
    rows = rows.dropDuplicates(["line_id"]).select("channel", "ts", F.size(split_fields("line", " ")).alias("tokens"))
    aggs = [F.count(F.lit(1)).alias("messages"), F.sum("tokens").alias("tokens")]
    return split_session_agg(rows, ["channel"], aggs, gap_seconds=60, bucket_seconds=600)
