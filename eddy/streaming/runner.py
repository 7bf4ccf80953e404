"""Running streaming queries to completion, with checkpoints and retries.

A job writes its results and its checkpoint under one run folder.  The
folder lives in the shared checkpoint location the session names in
``spark.checkpoint.dir``; a local session without that setting gets a fresh
temporary folder instead (as tests do).  A clustered session without it is
refused, since machine-local folders do not survive a lost executor.

Restarting a job with the same run folder resumes from its checkpoint:
offsets, state and sink commits carry over, so no row is lost or repeated.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set on local sessions when unset)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    folder = tempfile.mkdtemp(prefix="eddy-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/eddy-runs/{job}/{uuid.uuid4().hex}"


def run_until_done(
    start: Callable[[], StreamingQuery],
    retries: int = 2,
    retry_wait_seconds: float = 2.0,
    stop_when_idle: bool = False,
) -> None:
    """Run a query to the end of its input; restart it from its checkpoint on failure.

    A failed attempt is restarted up to ``retries`` times, ``retry_wait_seconds``
    apart.  Queries on an available-now trigger stop by themselves; with
    ``stop_when_idle`` a query on a processing-time trigger is stopped once it
    has processed something and finds no new input.
    """
    attempt = 0
    while True:
        query = start()
        try:
            if stop_when_idle:
                while not query.awaitTermination(1):
                    status = query.status
                    if query.recentProgress and not status["isDataAvailable"] and not status["isTriggerActive"]:
                        query.stop()
                        break
            query.awaitTermination()
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(retry_wait_seconds)


def trigger_args(available_now: bool, processing_time: str | None) -> dict:
    """Trigger settings: drain what is there and stop, or run every interval."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": processing_time or "5 seconds"}


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", by: Sequence[str] = ()) -> None:
    """Write one micro-batch as its own partition, cut further ``by`` columns; nothing is ever overwritten.

    A batch that is replayed after a failure is written again as the next
    ``attempt``.  :func:`read_batches` takes the last attempt of each batch, so
    the output stays exactly-once.
    """
    for attempt in count():
        try:
            df.write.format(fmt).partitionBy(*by).save(f"{path}/batch_id={batch_id}/attempt={attempt}")
            return
        except AnalysisException as err:
            if err.getCondition() != "PATH_ALREADY_EXISTS":
                raise


def write_text_batch(df: DataFrame, column: str, path: str, batch_id: int) -> None:
    """Write one micro-batch's ``column`` as text lines."""
    write_batch(df.select(F.col(column).alias("value")), path, batch_id, "text")


def read_attempts(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All that :func:`write_batch` wrote, with ``batch_id`` and ``attempt``."""
    schema += ", batch_id BIGINT, attempt INT"
    try:
        return spark.read.schema(schema).format(fmt).option("lineSep", "\n").load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The rows of every micro-batch, each batch as its last attempt wrote it."""
    rows = read_attempts(spark, path, schema, fmt)
    # one row for each batch that failed and was replayed; other partitions are not read
    replayed = rows.where("attempt > 0").groupBy("batch_id").agg(F.max("attempt")).collect()
    for batch_id, last in replayed:
        rows = rows.where((F.col("batch_id") != batch_id) | (F.col("attempt") == last))
    return rows.drop("batch_id", "attempt")
