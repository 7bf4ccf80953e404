"""Words used in bursts: groups of occurrences that fill in time or expire, published live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

from eddy.operators import parse
from eddy.sources import read_feed_stream, table_path
from eddy.streaming.in_order import InOrder
from eddy.streaming.jobs import StreamJob, keep_state_on_disk
from eddy.streaming.live import DELAY_SECONDS, run_live
from eddy.streaming.runner import new_run_dir

FEED = "word_lines"
SHARES = 512  # keys that the words are dealt over
BURSTS = "word STRING, group_no BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, occurrences BIGINT, filled BOOLEAN"


class WordGroups(InOrder):
    """The words of one share: their open groups and how many groups each has had."""

    waiting = "us BIGINT, id BIGINT, pos INT, word STRING"
    order = 3
    results = ["word", "group_no", "first_us", "last_us", "occurrences", "filled"]

    def __init__(self, size: int, expiry_seconds: float):
        self.size, self.expiry = size, int(expiry_seconds * 1e6)

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.open = handle.getListState("open", "word STRING, no BIGINT, first BIGINT, last BIGINT, n BIGINT")
        self.numbers = handle.getMapState("numbers", "word STRING", "no BIGINT")

    def take(self, key: tuple, ready: list[tuple], passed: int) -> tuple[list[tuple], int | None]:
        groups = {word: (no, first, last, n) for word, no, first, last, n in self.open.get()}
        had = bool(groups)
        done, numbers = [], {}
        for us, _, _, word in ready:
            if word in groups and us - groups[word][1] > self.expiry:
                done.append((word, *groups.pop(word), False))
            if word not in groups:
                if word not in numbers:
                    numbers[word] = self.numbers.getValue((word,))[0] if self.numbers.containsKey((word,)) else 0
                numbers[word] += 1
                groups[word] = (numbers[word], us, us, 0)
            no, first, _, n = groups[word]
            groups[word] = (no, first, us, n + 1)
            if n + 1 == self.size:
                done.append((word, *groups.pop(word), True))
        # no row to come is early enough for these
        done += [(word, *groups.pop(word), False) for word in [w for w, g in groups.items() if g[1] + self.expiry <= passed]]
        for word, no in numbers.items():
            self.numbers.updateValue((word,), (no,))
        if groups:
            self.open.put([(word, *group) for word, group in groups.items()])
        elif had:
            self.open.clear()
        return done, min(first for _, first, _, _ in groups.values()) + self.expiry if groups else None


def word_bursts(spark: SparkSession, source: str, job: StreamJob, delay_seconds: float = DELAY_SECONDS, size: int = 3,
                expiry_seconds: float = 60, finish: bool = False) -> DataFrame:
    """Consecutive groups of ``size`` occurrences of each word, in event-time order.

    The first occurrence opens a group; others join it for ``expiry_seconds``.
    A group is published when it is full or has expired, which frees its
    state; only the number of groups a word has had is kept.  Late rows are
    left out and kept in the side table ``late``.
    """
    keep_state_on_disk(spark)

    def publish(admitted: dict[str, DataFrame], drain: StreamJob) -> None:
        words = parse.tokens(admitted[FEED]).select(
            F.pmod(F.xxhash64("word"), F.lit(SHARES)).alias("share"), F.unix_micros("ts").alias("us"), "id", "pos", "word")
        groups = words.groupBy("share").transformWithStateInPandas(
            WordGroups(size, expiry_seconds),
            "word STRING, group_no BIGINT, first_us BIGINT, last_us BIGINT, occurrences BIGINT, filled BOOLEAN", "Append", "EventTime")
        drain.file_sink(groups.select("word", "group_no", F.timestamp_micros("first_us").alias("first_ts"),
                                      F.timestamp_micros("last_us").alias("last_ts"), "occurrences", "filled"), "bursts")

    rows = read_feed_stream(spark, source, FEED, job.max_files_per_trigger).select(
        F.lit(FEED).alias("feed"), F.col("line_id").alias("id"), "ts", "line", F.lit(True).alias("kept"))
    run_live(spark, rows, [FEED], job, publish, delay_seconds, finish, distinct=False)
    return spark.read.schema(BURSTS).parquet(job.out("bursts"))


def word_bursts_query(spark: SparkSession, base: str) -> DataFrame:
    """Bursts in the whole word feed in ``base``."""
    return word_bursts(spark, table_path(base, FEED), StreamJob(new_run_dir(spark, "word_bursts")), finish=True)
