"""Restartable streaming jobs over the line feeds.

Every job reads a feed as a stream, keeps its progress (and state, where it
has any) in a checkpoint under ``run_dir`` and writes results under the same
folder.  Calling a job again with the same ``run_dir`` resumes where it
stopped; with ``available_now`` it drains the input present and returns,
otherwise it keeps running on a ``processing_time`` trigger.

Result tables:

* append-only results go through the Parquet file sink, whose commit log
  makes them exactly-once;
* window counts, which change as late rows arrive, are emitted in update mode,
  one micro-batch per partition; once the input is drained the newest counts
  are written as the final table, one row a window and key;
* results that depend on arrival order (running values, count windows, alerts,
  sessions) are computed from all rows that the stream has stored.

Each ``*_query(spark, base)`` function runs its job once over the feed tables
in ``base`` in a fresh run folder and returns the final result table.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import (
    allow_duplicate_keys,
    parse_java_double,
    round_half_up,
    typed_member,
    with_java_double_text,
)
from eddy.functions.json import is_object, parse_json
from eddy.operators import parse
from eddy.operators.combine import tumbling_window_join
from eddy.operators.windows import windowed_agg
from eddy.plans import outputs
from eddy.sources import read_feed_stream, sized_state, table_path
from eddy.streaming.runner import (
    new_run_dir,
    read_attempts,
    read_batches,
    run_until_done,
    trigger_args,
    write_batch,
    write_text_batch,
)

WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, {key} STRING, count BIGINT"


class StreamJob:
    """Where one job keeps its checkpoint and output, and how it is triggered."""

    def __init__(self, run_dir: str, available_now: bool = True, processing_time: str | None = "5 seconds",
                 max_files_per_trigger: int | None = None, stop_when_idle: bool = False):
        self.run_dir = run_dir.rstrip("/")
        self.available_now = available_now
        self.processing_time = processing_time
        self.max_files_per_trigger = max_files_per_trigger
        self.stop_when_idle = stop_when_idle

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.run_dir}/_checkpoints/{name}"

    def out(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def trigger(self) -> dict:
        return trigger_args(self.available_now, self.processing_time)

    def file_sink(self, df: DataFrame, name: str, mode: str = "append", fmt: str = "parquet") -> None:
        """Run ``df`` into a file sink at ``out(name)`` (exactly-once)."""
        def start():
            return (
                df.writeStream.format(fmt).outputMode(mode)
                .option("checkpointLocation", self.checkpoint(name))
                .option("path", self.out(name))
                .trigger(**self.trigger())
                .start()
            )
        run_until_done(start, stop_when_idle=self.stop_when_idle)

    def together(self, *runs: Callable[[], None]) -> None:
        """Run several streams of one job side by side, so that each starts at once."""
        with ThreadPoolExecutor(len(runs)) as pool:
            for running in [pool.submit(run) for run in runs]:
                running.result()

    def batches(self, df: DataFrame, name: str, handler, mode: str = "update") -> None:
        """Run ``df`` through ``handler(batch_df, batch_id)`` per micro-batch."""
        def start():
            return (
                df.writeStream.outputMode(mode)
                .option("checkpointLocation", self.checkpoint(name))
                .foreachBatch(handler)
                .trigger(**self.trigger())
                .start()
            )
        run_until_done(start, stop_when_idle=self.stop_when_idle)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep stream state in RocksDB, outside the executors' heap, unless the session names another store.

    Rows count however late they arrive, so the state of joins, window counts
    and seen ids grows with the feed.  A resumed stream stays with the store
    that its checkpoint names.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _source(spark: SparkSession, source: str, name: str, job: StreamJob) -> DataFrame:
    keep_state_on_disk(spark)
    return read_feed_stream(spark, source, name, job.max_files_per_trigger)


def _window_counts(rows: DataFrame, key: str, size: str, time_col: str = "ts") -> DataFrame:
    """Number of rows per tumbling window and ``key``."""
    return windowed_agg(rows, [key], [F.count(F.lit(1)).alias("count")], size, time_col=time_col)


def _final_counts(spark: SparkSession, job: StreamJob, key: str, size: str, slide: str | None = None) -> DataFrame:
    """Write each window's last count once, to a new folder under ``results``, and return that table.

    With ``slide`` the stream has counted panes of that length, which are added
    up to windows here.
    """
    written = read_attempts(spark, job.out("counts"), WINDOW_COUNT_SCHEMA.format(key=key))
    newest = written.groupBy("window_start", "window_end", key).agg(
        F.max_by("count", F.struct("batch_id", "attempt")).alias("count"))
    if slide:
        newest = windowed_agg(newest, [key], [F.sum("count").alias("count")], size, slide, time_col="window_start")
    path = f"{job.out('results')}/{time.time_ns()}"
    newest.write.parquet(path)
    return spark.read.schema(newest.schema).parquet(path)


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- ingestion

INGEST_LINE_SCHEMA = "line_id BIGINT, channel STRING, ts TIMESTAMP, line STRING"


def ingest_line_feed(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """word_lines into a typed table; rows without a line go to ``quarantine``."""
    rows = _source(spark, source, "word_lines", job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("line").isNotNull()), job.out("accepted"), batch_id)
        write_batch(batch.where(F.col("line").isNull()).select("line_id"), job.out("quarantine"), batch_id)
        batch.unpersist()

    job.batches(rows, "ingest", handle, mode="append")
    return read_batches(spark, job.out("accepted"), INGEST_LINE_SCHEMA)


JSON_FEED_SCHEMA = (
    "msg_id BIGINT, ts TIMESTAMP, message_id BIGINT, created_at TIMESTAMP, text STRING, lang STRING, screen_name STRING"
)


def parse_messages(df: DataFrame) -> DataFrame:
    """Typed columns from JSON objects; ``is_object`` marks lines that are objects.

    A member is kept only with the stated JSON type: integer ``id`` and
    ``created_at`` (epoch milliseconds), string ``text``, ``lang`` and
    ``user.screen_name``.
    """
    v = parse_json("line")
    user = F.try_variant_get(v, "$.user", "variant")
    created = typed_member(v, "$.created_at", "integer", "bigint")  # the years 1 to 9999 count
    screen = F.when(F.schema_of_variant(user).startswith("OBJECT"), typed_member(v, "$.user.screen_name", "string", "string"))
    return df.select(
        "msg_id",
        "ts",
        F.coalesce(is_object(v), F.lit(False)).alias("is_object"),
        typed_member(v, "$.id", "integer", "bigint").alias("message_id"),
        F.when(created.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(created)).alias("created_at"),
        typed_member(v, "$.text", "string", "string").alias("text"),
        typed_member(v, "$.lang", "string", "string").alias("lang"),
        screen.alias("screen_name"),
        "line",
    )


def ingest_json_feed(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """feed_messages parsed into typed columns; non-objects go to ``quarantine``."""
    allow_duplicate_keys(spark)
    parsed = parse_messages(_source(spark, source, "feed_messages", job))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("is_object").drop("is_object", "line"), job.out("messages"), batch_id)
        write_batch(batch.where(~F.col("is_object")).select("msg_id", "line"), job.out("quarantine"), batch_id)
        batch.unpersist()

    job.batches(parsed, "ingest", handle, mode="append")
    return read_batches(spark, job.out("messages"), JSON_FEED_SCHEMA)


DISTINCT_SPEED_SCHEMA = "reading_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, line STRING"


def distinct_speed_readings(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Each reading once: redelivered copies are dropped, also after a restart.

    The ids seen so far live in the checkpointed state, since copies may
    arrive any time later.
    """
    rows = _source(spark, source, "speed_readings", job).dropDuplicates(["reading_id"])
    job.file_sink(rows, "distinct")
    return _read_sink(spark, job.out("distinct"), DISTINCT_SPEED_SCHEMA)


MERGED_SCHEMA = "source STRING, line_id BIGINT, ts TIMESTAMP, line STRING"


def merged_line_streams(spark: SparkSession, word_source: str, number_source: str, job: StreamJob) -> DataFrame:
    """word_lines and number_lines as one stream, every row kept, tagged by source."""
    words = _source(spark, word_source, "word_lines", job).select(F.lit("word_lines").alias("source"), "line_id", "ts", "line")
    numbers = _source(spark, number_source, "number_lines", job).select(F.lit("number_lines").alias("source"), "line_id", "ts", "line")
    job.file_sink(words.unionByName(numbers), "merged")
    return _read_sink(spark, job.out("merged"), MERGED_SCHEMA)


def numeric_line_filter(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Numeric lines of number_lines, untrimmed, as a table and as text lines."""
    rows = _source(spark, source, "number_lines", job)
    kept = rows.where(parse_java_double("line").isNotNull()).select("line_id", "line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, job.out("kept"), batch_id)
        write_text_batch(batch, "line", job.out("kept_text"), batch_id)
        batch.unpersist()

    job.batches(kept, "kept", handle, mode="append")
    return read_batches(spark, job.out("kept"), "line_id BIGINT, line STRING")


def numeric_line_rounding(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Numeric lines rounded half up to BIGINT, as a table and as text lines."""
    rows = _source(spark, source, "number_lines", job)
    value = parse_java_double("line")
    rounded = rows.where(value.isNotNull()).select("line_id", round_half_up(value).alias("value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, job.out("values"), batch_id)
        write_text_batch(batch.withColumn("text", F.col("value").cast("string")), "text", job.out("values_text"), batch_id)
        batch.unpersist()

    job.batches(rounded, "values", handle, mode="append")
    return read_batches(spark, job.out("values"), "line_id BIGINT, value BIGINT")


# ------------------------------------------------------- windowed counts

def _lang_stream(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    allow_duplicate_keys(spark)
    return parse.message_language(_source(spark, source, "feed_messages", job))


def language_count(spark: SparkSession, source: str, job: StreamJob, size: str = "10 seconds",
                   slide: str | None = None) -> DataFrame:
    """Valid messages per window and language, counting rows however late.

    Counts are kept in state without a watermark (no row is too late) and
    emitted in update mode; invalid lines go to ``quarantine`` with their id.
    """
    msgs = _lang_stream(spark, source, job)
    counts = _window_counts(msgs.where("valid"), "lang", slide or size)
    bad = msgs.where(~F.col("valid")).select("msg_id", "line")
    job.together(
        lambda: job.batches(counts, "counts", lambda b, i: write_batch(b, job.out("counts"), i)),
        lambda: job.file_sink(bad, "quarantine"),
    )
    return _final_counts(spark, job, "lang", size, slide)


def language_count_by_arrival_time(spark: SparkSession, source: str, job: StreamJob,
                                   size: str = "10 seconds") -> DataFrame:
    """Valid messages per language per window of arrival (processing) time.

    Each row is stamped with the time its micro-batch started, so windows
    group messages by when they reached the job rather than when they were
    sent; results depend on arrival and are not repeatable.
    """
    msgs = _lang_stream(spark, source, job).withColumn("arrived", F.current_timestamp())
    counts = _window_counts(msgs.where("valid"), "lang", size, time_col="arrived")
    job.batches(counts, "counts", lambda b, i: write_batch(b, job.out("counts"), i))
    return _final_counts(spark, job, "lang", size)


def sliding_word_count(spark: SparkSession, source: str, job: StreamJob, size: str = "30 seconds",
                       slide: str | None = "5 seconds") -> DataFrame:
    """Trimmed-token counts per window, counting rows however late (update mode).

    The state holds each token once, in the pane between two window starts;
    ``size`` must be a multiple of ``slide``.
    """
    spark = sized_state(spark, source)
    # dealt out first, as a file is only cut between its row groups and a line may hold thousands of words
    toks = parse.tokens(_source(spark, source, "word_lines", job).repartition("line_id"), trimmed=True)
    counts = _window_counts(toks, "word", slide or size)
    job.batches(counts, "counts", lambda b, i: write_batch(b, job.out("counts"), i))
    return _final_counts(spark, job, "word", size, slide)


JOIN_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, name STRING, salary STRING, dept STRING"


def salary_department_join(spark: SparkSession, salary_source: str, dept_source: str, job: StreamJob) -> DataFrame:
    """Stream-stream join of salaries and departments by name and 30-second window.

    Without a watermark both sides stay in state, so a row pairs with every
    matching row however late either arrives; each pair is emitted once.
    """
    def side(src: str, name: str, detail: str) -> DataFrame:
        rows = parse.parse_name_detail(_source(spark, src, name, job), detail)
        return rows.where("valid").select("name", detail, "ts")

    joined = tumbling_window_join(side(salary_source, "salary_lines", "salary"), side(dept_source, "dept_lines", "dept"),
                                  "name", "salary", "dept", "30 seconds")
    job.file_sink(joined, "joined")
    return _read_sink(spark, job.out("joined"), JOIN_SCHEMA)


# ------------------------------------- results that depend on arrival order
#
# A copy of a row may arrive long after its original, and belongs beside it.
# These jobs store every row they receive exactly once and compute their result
# from all rows stored so far with the bucketed batch plan.  Late copies land in
# their place, no key or feed is confined to one task, and a stream that was
# stopped and resumed gives the rows of one batch run.  Micro-batches only store
# rows, so their size is bounded by ``max_files_per_trigger`` alone.

def _published(spark: SparkSession, source: str, name: str, job: StreamJob,
               result: Callable[[SparkSession, str, str], DataFrame]) -> DataFrame:
    """Store what the feed brings; write and return the result over all of it.

    Every call writes its result, with its text lines and quarantine, to a new
    folder under ``results``; nothing already written is changed.
    """
    job.file_sink(_source(spark, source, name, job), f"received/{name}.parquet")
    return result(spark, job.out("received"), f"{job.out('results')}/{time.time_ns()}")


def session_max_view_time(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Longest view per user, page and session, one row a session."""
    return _published(spark, source, "session_lines", job, outputs.session_max_view_time)


def running_word_count(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Running count per word, one row per token; also ``(word,count)`` lines."""
    return _published(spark, source, "word_lines", job, outputs.running_word_count)


def word_count_every_third(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """A row each time a word completes a group of three; also ``word: count`` lines."""
    return _published(spark, source, "word_lines", job, outputs.word_count_every_third)


def running_page_view_average(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Running mean per page; also ``(page,average)`` lines and a quarantine."""
    return _published(spark, source, "view_lines", job, outputs.running_page_view_average)


def speed_alerts(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """The global alert job, copies counted as readings; also its messages as lines."""
    return _published(spark, source, "speed_readings", job, outputs.speed_alerts)


def speed_alerts_integer_average(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """The global alert job with integer sums and means."""
    return _published(spark, source, "speed_readings", job, outputs.speed_alerts_integer_average)


def speed_alerts_reduced(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """The global alert job with the counter-and-sum wording."""
    return _published(spark, source, "speed_readings", job, outputs.speed_alerts_reduced)


def speed_alerts_per_sensor(spark: SparkSession, source: str, job: StreamJob) -> DataFrame:
    """Alerts per sensor, each reading counted once however often it arrives."""
    return _published(spark, source, "speed_readings", job, outputs.speed_alerts_per_sensor)


# ------------------------------------------------- query entry points

def _fresh(spark: SparkSession, name: str) -> StreamJob:
    return StreamJob(new_run_dir(spark, name))


def numeric_line_filter_query(spark: SparkSession, base: str) -> DataFrame:
    return numeric_line_filter(spark, table_path(base, "number_lines"), _fresh(spark, "numeric_line_filter"))


def numeric_line_rounding_query(spark: SparkSession, base: str) -> DataFrame:
    return numeric_line_rounding(spark, table_path(base, "number_lines"), _fresh(spark, "numeric_line_rounding"))


def language_count_tumbling_query(spark: SparkSession, base: str) -> DataFrame:
    return language_count(spark, table_path(base, "feed_messages"), _fresh(spark, "language_count_tumbling"))


def sliding_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    return sliding_word_count(spark, table_path(base, "word_lines"), _fresh(spark, "sliding_word_count"))


def salary_department_join_query(spark: SparkSession, base: str) -> DataFrame:
    return salary_department_join(spark, table_path(base, "salary_lines"), table_path(base, "dept_lines"),
                                  _fresh(spark, "salary_department_join"))


def ingest_line_feed_query(spark: SparkSession, base: str) -> DataFrame:
    return ingest_line_feed(spark, table_path(base, "word_lines"), _fresh(spark, "ingest_line_feed"))


def ingest_json_feed_query(spark: SparkSession, base: str) -> DataFrame:
    return ingest_json_feed(spark, table_path(base, "feed_messages"), _fresh(spark, "ingest_json_feed"))


def distinct_speed_readings_query(spark: SparkSession, base: str) -> DataFrame:
    return distinct_speed_readings(spark, table_path(base, "speed_readings"), _fresh(spark, "distinct_speed_readings"))


def merged_line_streams_query(spark: SparkSession, base: str) -> DataFrame:
    return merged_line_streams(spark, table_path(base, "word_lines"), table_path(base, "number_lines"),
                               _fresh(spark, "merged_line_streams"))


def resumable_language_count_query(spark: SparkSession, base: str) -> DataFrame:
    return language_count(spark, table_path(base, "feed_messages"), _fresh(spark, "resumable_language_count"))


def language_count_by_arrival_time_query(spark: SparkSession, base: str) -> DataFrame:
    return language_count_by_arrival_time(spark, table_path(base, "feed_messages"),
                                          _fresh(spark, "language_count_by_arrival_time"))


def resumable_sliding_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    return sliding_word_count(spark, table_path(base, "word_lines"), _fresh(spark, "resumable_sliding_word_count"))


def resumable_salary_department_join_query(spark: SparkSession, base: str) -> DataFrame:
    return salary_department_join(spark, table_path(base, "salary_lines"), table_path(base, "dept_lines"),
                                  _fresh(spark, "resumable_salary_department_join"))


def resumable_session_max_view_time_query(spark: SparkSession, base: str) -> DataFrame:
    return session_max_view_time(spark, table_path(base, "session_lines"), _fresh(spark, "resumable_session_max_view_time"))


def resumable_running_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    return running_word_count(spark, table_path(base, "word_lines"), _fresh(spark, "resumable_running_word_count"))


def resumable_running_page_view_average_query(spark: SparkSession, base: str) -> DataFrame:
    return running_page_view_average(spark, table_path(base, "view_lines"),
                                     _fresh(spark, "resumable_running_page_view_average"))


def resumable_speed_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    """The global alert stream on a 5-second processing-time trigger, stopped once caught up."""
    job = StreamJob(new_run_dir(spark, "resumable_speed_alerts"), available_now=False,
                    processing_time="5 seconds", stop_when_idle=True)
    return speed_alerts(spark, table_path(base, "speed_readings"), job)


def resumable_speed_alerts_per_sensor_query(spark: SparkSession, base: str) -> DataFrame:
    return speed_alerts_per_sensor(spark, table_path(base, "speed_readings"),
                                   _fresh(spark, "resumable_speed_alerts_per_sensor"))


def running_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    return running_word_count(spark, table_path(base, "word_lines"), _fresh(spark, "running_word_count"))


def word_count_every_third_query(spark: SparkSession, base: str) -> DataFrame:
    return word_count_every_third(spark, table_path(base, "word_lines"), _fresh(spark, "word_count_every_third"))


def running_page_view_average_query(spark: SparkSession, base: str) -> DataFrame:
    return running_page_view_average(spark, table_path(base, "view_lines"), _fresh(spark, "running_page_view_average"))


def session_max_view_time_query(spark: SparkSession, base: str) -> DataFrame:
    return session_max_view_time(spark, table_path(base, "session_lines"), _fresh(spark, "session_max_view_time"))


def speed_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    return speed_alerts(spark, table_path(base, "speed_readings"), _fresh(spark, "speed_alerts"))


def speed_alerts_integer_average_query(spark: SparkSession, base: str) -> DataFrame:
    return speed_alerts_integer_average(spark, table_path(base, "speed_readings"),
                                        _fresh(spark, "speed_alerts_integer_average"))


def speed_alerts_reduced_query(spark: SparkSession, base: str) -> DataFrame:
    return speed_alerts_reduced(spark, table_path(base, "speed_readings"), _fresh(spark, "speed_alerts_reduced"))
