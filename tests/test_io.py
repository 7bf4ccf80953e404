"""Line sources and job outputs: ordered text files in, tables and text lines out."""

import os

import pytest
from pyspark.sql import functions as F

from eddy.plans import parsing
from eddy.plans.publish import publish
from eddy.sources import read_lines, read_numbered_lines, read_table, read_table_stream, tuple_text, write_ordered_text


def test_read_lines_keeps_order_and_edges(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("2.5\n\n  3 \r\nabc\r1e3\n")
    rows = read_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line for r in rows] == ["2.5", "", "  3 \r", "abc\r1e3"]
    assert [r.line_no for r in rows] == [0, 1, 2, 3]


def test_publish_writes_table_text_and_quarantine(spark, sf001, scratch):
    result = parsing.numeric_line_filter(spark, sf001)
    bad = parsing.quarantine(parsing.numbers(spark, sf001).withColumn("valid", F.col("value").isNotNull()), "line_id")
    out = publish(spark, "numeric_line_filter", result, text=lambda d: d.select("line"), quarantine=bad,
                  run_dir=os.path.join(scratch, "run"))
    assert out.count() == result.count()
    text = spark.read.text(os.path.join(scratch, "run", "text"))
    assert text.count() == result.count()
    total = spark.read.parquet(os.path.join(sf001, "number_lines.parquet")).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "run", "quarantine")).count()
    assert out.count() + quarantined == total


def test_tuple_text(spark):
    df = spark.createDataFrame([("home", "7.5")], "page string, avg string")
    assert df.select(tuple_text("page", "avg")).first()[0] == "(home,7.5)"


@pytest.mark.parametrize("head,tail", [(b"", b"\n"), (b"", b""), (b"\xef\xbb\xbf", b"\n"), (b"\xef\xbb\xbf", b"end")])
def test_numbered_lines_of_shared_files(spark, scratch, head, tail):
    """Several readers share each file; splits begin within lines and characters."""
    lines = [("é漢🙂" * (k % 7) + f" {k}\r" * (k % 3)).encode() for k in range(4000)] + [b"", b"x" * 9000, b"", b"last"]
    os.makedirs(os.path.join(scratch, "text"))
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch, "text", name), "wb") as out:
            out.write(head + b"\n".join(lines) + tail)
    data = head + b"\n".join(lines) + tail
    want, start = [], 0
    for number, line in enumerate(data.removesuffix(b"\n").split(b"\n"), 1):
        want.append((number, start, line.decode()))
        start += len(line) + 1
    small = spark.newSession()
    small.conf.set("spark.sql.files.maxPartitionBytes", "4099")
    small.conf.set("spark.sql.files.openCostInBytes", "1")
    found = read_numbered_lines(small, os.path.join(scratch, "text"))
    assert small.read.text(os.path.join(scratch, "text")).rdd.getNumPartitions() > 20
    for name in ("a.txt", "b.txt"):
        rows = found.where(F.col("file").endswith(name)).orderBy("line_no").select("line_no", "byte_start", "line").collect()
        assert list(map(tuple, rows)) == want


def test_ordered_text_is_one_file(spark, scratch):
    """Many tasks order the lines; the file has them all, in order, as they are."""
    ids = [k * 997 for k in range(-300, 3000)]
    rows = [(k, ["", " a\r", "b\nc", "é漢", None][k % 5]) for k in ids]
    lines = spark.createDataFrame(rows[::-1], "id long, line string").repartition(7)
    for name, table in (("all", lines), ("none", lines.where("id is null"))):
        write_ordered_text(table, "line", "id", os.path.join(scratch, name))
    parts = [n for n in os.listdir(os.path.join(scratch, "all")) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(scratch, "all", parts[0]), "rb") as file:
        assert file.read().decode() == "".join(f"{line or ''}\n" for _, line in rows)
    assert spark.read.text(os.path.join(scratch, "none")).count() == 0


def test_feeds_on_another_default_file_system(spark, sf001, scratch):
    """A path without a scheme is looked up where the session keeps its files, also when the table is a folder."""
    read_table(spark, sf001, "number_lines").repartition(3).write.parquet(os.path.join(scratch, "number_lines.parquet"))
    other = spark.newSession()
    other.conf.set("fs.defaultFS", "viewfs://feeds/")
    other.conf.set("fs.viewfs.mounttable.feeds.link./mounted", f"file://{scratch}")
    stream = read_table_stream(other, "/mounted", "number_lines")
    query = (stream.writeStream.format("parquet").option("path", f"file://{scratch}/out")
             .option("checkpointLocation", f"file://{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == read_table(other, "/mounted", "number_lines").count() > 0
