"""Live results: each row is published once, as soon as event time has moved past it.

A live job runs two streams over its feeds.  The first admits rows: it drops
redelivered copies and sets late rows aside in a side table.  A row is late
when its time is more than ``delay_seconds`` behind the newest time among the
rows of its feed with smaller ids, so lateness does not depend on how the feed
was cut into micro-batches.  After each of its micro-batches the second stream
takes the admitted rows under a watermark, publishes what is final and frees
its state.  No admitted row is ever behind that watermark.

Feeds deliver rows in the order of their ids, except for copies of earlier
rows.  ``finish`` declares that a feed has ended: whatever is still open is
closed and published, and rows that come later are not read.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eddy.operators.running import running_max_before
from eddy.streaming.jobs import StreamJob
from eddy.streaming.runner import read_attempts, read_batches, write_batch

DELAY_SECONDS = 600
MARKS = "feed STRING, newest_id BIGINT, newest_us BIGINT"
#: The time of the row that ends a feed.
END = datetime.datetime(9999, 1, 1, tzinfo=datetime.timezone.utc)


@contextmanager
def kept_until_done() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that persists what it is given until the block ends."""
    with ExitStack() as stack:
        def keep(rows: DataFrame) -> DataFrame:
            stack.callback(rows.persist().unpersist)
            rows.count()  # a plan that uses them several times at once would compute them on several executors
            return rows

        yield keep


def mark_late(rows: DataFrame, feeds: list[str], marks: list, delay_seconds: float,
              keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each new row of ``feed, id, ts`` once, with ``late``; rows without a time are dropped.

    ``marks`` holds the newest id and time that each feed had before; rows up
    to that id are copies.  ``keep`` persists the rows, so that ``rows`` is
    read once however often the result is used.
    """
    def known(value: str, default: int) -> F.Column:
        pairs = [F.lit(x) for m in marks if m[value] is not None for x in (m["feed"], m[value])]
        found = F.create_map(*pairs)[F.col("feed")] if pairs else F.lit(None).cast("bigint")
        return F.coalesce(found, F.lit(default))

    lowest = -(1 << 62)
    fresh = rows.where(F.col("ts").isNotNull() & (F.col("id") > known("newest_id", lowest)))
    marked = running_max_before(fresh, "id", "ts", unique=True, keys=["feed"] if len(feeds) > 1 else [], keep=keep)
    mark = F.greatest(F.unix_micros("high_mark"), known("newest_us", lowest))
    late = F.unix_micros("ts") < mark - int(delay_seconds * 1e6)
    return marked.withColumn("late", late).drop("high_mark")


def newest(rows: DataFrame) -> DataFrame:
    """The greatest id and time of each feed."""
    return rows.groupBy("feed").agg(F.max("id").alias("newest_id"), F.max(F.unix_micros("ts")).alias("newest_us"))


def _newest_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("feed").agg(F.max("newest_id").alias("newest_id"), F.max("newest_us").alias("newest_us"))


def _marks_before(spark: SparkSession, job: StreamJob, batch_id: int) -> DataFrame:
    """What the micro-batch before ``batch_id`` left, one row a feed."""
    written = read_attempts(spark, f"{job.out('marks')}/batch_id={batch_id - 1}", MARKS)
    return _newest_marks(written)  # attempts of one micro-batch are equal


def run_live(spark: SparkSession, rows: DataFrame, feeds: list[str], job: StreamJob,
             publish: Callable[[dict[str, DataFrame], StreamJob], None], delay_seconds: float = DELAY_SECONDS,
             finish: bool = False, distinct: bool = True, condense: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Admit the stream ``rows`` (``feed, id, ts, kept`` and more) and publish after each micro-batch.

    Rows whose ``kept`` is false only move time forward.  ``publish`` gets the
    admitted rows of every feed as a stream with its own watermark, and a job
    that drains what is there.  Where it combines feeds, the slowest one
    decides what is final.  Without ``distinct``, ``publish`` must expect rows
    again that a failed and replayed micro-batch has written twice.  The
    watermark frees all state, so the session's default store will do.
    ``condense`` may combine the admitted rows of a micro-batch to fewer rows of
    the same columns, each with the greatest ``id`` and ``ts`` of those it stands for.
    """
    schema = StructType([StructField(f.name, f.dataType) for f in rows.drop("kept").schema])
    drain = StreamJob(job.run_dir)

    def admitted(feed: str) -> DataFrame:
        stream = (
            spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
            .parquet(job.out(f"admitted/{feed}"))
            # one millisecond more, as rows exactly on the border are in time
            .withWatermark("ts", f"{int(delay_seconds * 1000) + 1} milliseconds")
        )
        open_rows = stream.where(F.col("ts") < F.lit(END))
        return open_rows.dropDuplicates(["id", "ts"]) if distinct else open_rows

    def admit(batch: DataFrame, batch_id: int) -> None:
        before = _marks_before(spark, job, batch_id)
        with kept_until_done() as keep:
            marked = mark_late(batch, feeds, before.collect(), delay_seconds, keep)
            kept = marked.where("kept").drop("kept")
            in_time = kept.where(~F.col("late")).drop("late")
            if condense:
                in_time = keep(condense(in_time).select(schema.names))
            for feed in feeds:
                write_batch(in_time.where(F.col("feed") == feed), job.out(f"admitted/{feed}"), batch_id)
            write_batch(kept.where("late").drop("late"), job.out("late"), batch_id)
            write_batch(_newest_marks(before.unionByName(newest(marked))), job.out("marks"), batch_id)
        publish({feed: admitted(feed) for feed in feeds}, drain)

    job.batches(rows, "admission", admit, mode="append")
    if finish:
        last = spark.createDataFrame([tuple(END if f.name == "ts" else None for f in schema)], schema)
        for feed in feeds:
            write_batch(last, job.out(f"admitted/{feed}"), 1 << 62)
        publish({feed: admitted(feed) for feed in feeds}, drain)


def late_rows(spark: SparkSession, job: StreamJob, schema: str) -> DataFrame:
    """The side table of rows that came too late."""
    return read_batches(spark, job.out("late"), schema)
