"""Readers for the raw line feeds, as batch tables or as streams.

Each feed is stored as Parquet under ``<base>/<name>.parquet`` (a file or a
folder of files).  Batch readers return the table as it is; stream readers
return a streaming DataFrame over the same files with the schema fixed up
front, so a stream never has to infer it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Arrival-id column of each feed.
ID_COLUMN = {
    "speed_readings": "reading_id",
    "word_lines": "line_id",
    "view_lines": "line_id",
    "session_lines": "line_id",
    "salary_lines": "line_id",
    "dept_lines": "line_id",
    "feed_messages": "msg_id",
    "number_lines": "line_id",
}

FEED_SCHEMAS = {
    "speed_readings": "reading_id BIGINT, sensor_id BIGINT, ts TIMESTAMP, line STRING",
    "word_lines": "line_id BIGINT, channel STRING, ts TIMESTAMP, line STRING",
    "view_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
    "session_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
    "salary_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
    "dept_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
    "feed_messages": "msg_id BIGINT, ts TIMESTAMP, line STRING",
    "number_lines": "line_id BIGINT, ts TIMESTAMP, line STRING",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base, name))


def small_tasks(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks stay small however large the tables are.

    Tasks after a shuffle take 8 MB of it and scans 16 MB of files, so sorts and hash tables stay small as well.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    return session


def sized_state(spark: SparkSession, path: str) -> SparkSession:
    """A session of :func:`small_tasks` for a stream that keeps most of the feed at ``path`` in its state.

    A stream never changes the number of parts that its state has at its first
    start.  Here each part gets 8 MB of the files that are there by then, and
    there are at least as many parts as ``spark`` asks for.
    """
    session = small_tasks(spark)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    parts = fs.getContentSummary(folder).getLength() // (8 << 20) + 1
    session.conf.set("spark.sql.shuffle.partitions", max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return session


def read_feed_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream over a feed stored at ``path``, one Parquet file or a folder of files.

    A single file is read through its folder with a name filter, since the
    file source watches folders.  Files are taken oldest first, so a feed cut
    into files in arrival order is replayed in arrival order.  No file is too
    old to be read.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).option("latestFirst", "false")
    # by default, files a week older than the newest one would be skipped
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream over table ``name`` under ``base``."""
    return read_feed_stream(spark, table_path(base, name), name, max_files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    # a path without a scheme lies in the session's default file system, not always on the local disk
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _numbered_lines(whole: DataFrame) -> DataFrame:
    pieces = F.split(F.col("value"), "\n", -1)
    parts = whole.select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(pieces).alias("line_no", "line"),
        F.size(pieces).alias("_n"),
    )
    last_empty = (F.col("line_no") == F.col("_n") - 1) & (F.col("line") == "")
    return parts.where(~last_empty).drop("_n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited text with its order: ``file, line_no, line``.

    Each file is read whole and split on ``\\n`` only (a lone ``\\r`` stays in
    the line), so ``(file, line_no)`` gives the arrival order that a plain
    line reader loses.  The empty piece after a final newline is dropped.
    Meant for bounded-size files, as a socket or log feed is rolled into.
    """
    return _numbered_lines(spark.read.text(path, wholetext=True))


def read_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming form of :func:`read_lines`: new text files as they land."""
    return _numbered_lines(spark.readStream.text(path, wholetext=True))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files too large for one reader: ``file, line_no, byte_start, line``.

    Spark deals each file out in splits, whose size
    ``spark.sql.files.maxPartitionBytes`` limits.  A line belongs to the split
    that reads it; lines and bytes of the splits before it, from a table with
    one row a split, give its number (from 1) and place in the file.  Only a
    line feed ends a line.  The number does not depend on where splits begin.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),  # in order within a split
        F.col("value").alias("line"),
        (F.octet_length("value") + 1).cast("bigint").alias("bytes"),
    )
    splits = rows.groupBy("file", "split").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"), F.first("size").alias("size"))
    in_file = Window.partitionBy("file")
    before = in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # readers swallow a byte order mark; three bytes more than the lines hold give it away
    marked = F.col("size") - F.sum("bytes").over(in_file) >= 2
    offsets = splits.select(
        "file", "split", marked.alias("marked"),
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
        (F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.when(marked, 3).otherwise(0)).alias("bytes_before"),
    )
    w = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("number", F.count(F.lit(1)).over(w)).withColumn("end", F.sum("bytes").over(w))
    joined = counted.join(offsets, ["file", "split"]).withColumn("line_no", F.col("lines_before") + F.col("number"))
    first = F.col("marked") & (F.col("line_no") == 1)
    return joined.select(
        "file", "line_no",
        F.when(first, 0).otherwise(F.col("bytes_before") + F.col("end") - F.col("bytes")).alias("byte_start"),
        F.when(first, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))
