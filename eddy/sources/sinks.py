"""Writers for results: plain text lines and typed tables.

Text output renders each row as one line, the way the line jobs print their
results; typed output keeps the columns in Parquet for further jobs.  Both
refuse to write over an existing folder unless the caller asks for a mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.running import order_bucket


def tuple_text(*cols: Column | str) -> Column:
    """Render values as ``(a,b,...)``; doubles must already be text."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def write_text(df: DataFrame, text_col: str, path: str, mode: str = "errorifexists") -> None:
    """Write one column as text files, one value per line."""
    df.select(F.col(text_col).alias("value")).write.mode(mode).text(path)


def write_ordered_text(df: DataFrame, text_col: str, order_col: str, path: str) -> None:
    """Write one column as one text file, one value per line, in the order of the BIGINT ``order_col``.

    Only one task can write a file.  Lines are therefore ordered and joined to
    blocks by many tasks first, and the last one passes the blocks on, one
    after another, without holding the text.
    """
    lines = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("at"), F.coalesce(text_col, F.lit("")).alias("line"))))
    blocks = df.groupBy(order_bucket(order_col).alias("block")).agg(lines.alias("lines"))
    text = blocks.select("block", F.array_join("lines.line", "\n").alias("value")).sort("block").select("value")
    # a checkpoint's partitions are in order, and joining them without a shuffle keeps it
    text.checkpoint().coalesce(1).write.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed rows as Parquet."""
    df.write.mode(mode).parquet(path)
