"""Event-time window aggregations: tumbling, sliding and session windows.

All windows are epoch-aligned and half-open, ``[start, end)``, on a timestamp
column.  Rows with a NULL time are left out.  These are plain ``groupBy``
aggregations, so Spark combines partial aggregates before the shuffle; the
same functions work on streams once a watermark (or update mode) is chosen by
the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.running import with_group_keys


def _window_bounds(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def windowed_agg(
    df: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    size: str,
    slide: str | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Aggregate per tumbling (``slide`` None) or sliding window and key.

    Returns ``window_start, window_end, keys..., aggs...``.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(win.alias("w"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "w"]
    return grouped.select(*_window_bounds(), *rest)


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: dict[str, Column],
    size: str,
    slide: str,
    time_col: str = "ts",
) -> DataFrame:
    """Sums per sliding window and key; ``size`` must be a multiple of ``slide``.

    Rows are summed once per pane, the stretch between two window starts, and
    only the pane sums are spread over the windows that hold the pane.
    Returns ``window_start, window_end, keys...`` and the named sums.
    """
    panes = windowed_agg(df, keys, [F.sum(c).alias(name) for name, c in sums.items()], slide, time_col=time_col)
    return windowed_agg(panes, keys, [F.sum(name).alias(name) for name in sums], size, slide, time_col="window_start")


def session_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    gap: str = "10 seconds",
    time_col: str = "ts",
) -> DataFrame:
    """Aggregate per session: rows of a key more than ``gap`` apart start a new one.

    Rows exactly ``gap`` apart share a session.  Returns ``keys...,
    session_start, session_end`` (last time plus the gap) and the aggregates.
    """
    grouped = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.session_window(time_col, gap).alias("s"))
        .agg(*aggs)
    )
    rest = [c for c in grouped.columns if c not in (*keys, "s")]
    return grouped.select(
        *keys,
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        *rest,
    )


def session_ids(
    df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int = 10,
    time_col: str = "ts",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``session_id`` (a struct) to every row with a time, per key.

    Rows of a key more than ``gap_seconds`` apart start a new session.  The
    key's rows are cut into ``bucket_seconds`` time ranges and sessionised
    inside each range by one window pass, so a hot key is spread over many
    tasks.  A small table with one row per key and range then decides which
    first session of a range continues the last session of the range before
    it (chains through ranges holding a single session included), and every
    row is labelled with the range and number where its session starts.
    """
    keys = list(keys)
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(time_col)
    df, kcols = with_group_keys(df.where(F.col(time_col).isNotNull()), keys)
    part = [*kcols, "__tb"]
    w_row = Window.partitionBy(*part).orderBy(time_col)
    staged = (
        df
        .withColumn("__tb", F.floor(t / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
        .withColumn("__prev", F.lag(t).over(w_row))
        .withColumn(
            "__lsid",
            F.sum(F.when(F.col("__prev").isNull() | (t - F.col("__prev") > gap_us), 1).otherwise(0)).over(
                w_row.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    w_key = Window.partitionBy(*kcols).orderBy("__tb")
    summary = staged.groupBy(*part).agg(
        F.min(t).alias("__first"), F.max(t).alias("__last"), F.max("__lsid").alias("__n")
    )
    joins_prev = F.coalesce(F.col("__first") - F.lag("__last").over(w_key) <= gap_us, F.lit(False))
    own_last = F.struct(F.col("__tb").alias("tb"), F.col("__n").alias("n"))
    mapping = (
        summary.withColumn("__joins", joins_prev)
        .withColumn("__anchor", F.when((F.col("__n") > 1) | ~F.col("__joins"), own_last))
        .withColumn(
            "__head_last",
            F.last("__anchor", ignorenulls=True).over(w_key.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "__first_sid",
            F.when(F.col("__joins"), F.lag("__head_last").over(w_key)).otherwise(
                F.struct(F.col("__tb").alias("tb"), F.lit(1).cast("bigint").alias("n"))
            ),
        )
        .select(*part, "__first_sid")
    )
    out = staged.join(mapping, part, "left")
    sid = F.when(F.col("__lsid") == 1, F.col("__first_sid")).otherwise(
        F.struct(F.col("__tb").alias("tb"), F.col("__lsid").cast("bigint").alias("n"))
    )
    return out.withColumn("session_id", sid).drop("__tb", "__prev", "__lsid", "__first_sid", *kcols)


def split_session_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    gap_seconds: int = 10,
    time_col: str = "ts",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Session aggregation that spreads hot keys: :func:`session_ids`, then a
    plain ``groupBy(keys, session_id)`` whose partial aggregates combine
    before the shuffle.  Same output as :func:`session_agg`."""
    labelled = session_ids(df, keys, gap_seconds, time_col, bucket_seconds)
    grouped = labelled.groupBy(*keys, "session_id").agg(
        F.min(time_col).alias("session_start"),
        F.timestamp_micros(F.max(F.unix_micros(time_col)) + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
        *aggs,
    )
    return grouped.drop("session_id")
