"""Running aggregates per key in arrival order, split so hot keys scale.

A running count or sum per key emits one row per input row.  A plain window
``partitionBy(key).orderBy(id)`` sends every row of a key to one task, so a
key holding a third of the feed would serialise a third of the work.  Here
each key's rows are cut into order ranges ("buckets", by default 2^14
arrival ids each):

1. one window per ``(key, bucket)`` computes the running values inside the bucket;
2. the bucket totals (one row per key and bucket) are prefix-summed per key,
   inside groups of 1024 buckets and then across groups;
3. each row adds the totals of the key's earlier buckets.

Counts are exact.  Sums are added in order inside a bucket; across bucket
borders the earlier buckets' total is added as one value, so results on a
key that spans several buckets can differ from a strictly sequential sum in
the last bits.  The bucket totals table has one row per key and bucket; AQE
broadcasts it when its measured size allows and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SPAN = 1 << 14


def order_bucket(order_col: str | Column, span: int = DEFAULT_BUCKET_SPAN) -> Column:
    """Range bucket of an arrival id (BIGINT) or an event time (TIMESTAMP)."""
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    return F.coalesce(F.floor(c / F.lit(span)).cast("bigint"), F.lit(-1).cast("bigint"))


def time_bucket(ts_col: str | Column, span_seconds: int = 3600) -> Column:
    """Range bucket of a timestamp: whole ``span_seconds`` periods since the epoch."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.coalesce(F.floor(F.unix_micros(c) / F.lit(span_seconds * 1_000_000)).cast("bigint"), F.lit(-1).cast("bigint"))


def with_group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for grouping keys: the key (or a default) and a NULL flag.

    Windows partitioned by these columns and joins on them group NULL keys
    together, and because the columns are never NULL a join on them is a
    plain equi-join that reuses the windows' hash partitioning instead of
    shuffling the rows again.
    """
    cols = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        kind = types[k].typeName()
        if kind == "string":
            stand_in = F.coalesce(F.col(k), F.lit(""))
        elif kind in ("long", "integer", "short", "byte"):
            stand_in = F.coalesce(F.col(k), F.lit(0).cast(types[k]))
        else:
            stand_in = F.coalesce(F.col(k).cast("string"), F.lit(""))
        df = df.withColumn(f"__kv{i}", stand_in).withColumn(f"__kn{i}", F.col(k).isNull())
        cols += [f"__kv{i}", f"__kn{i}"]
    return df, cols


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | None = None,
    bucket: Column | None = None,
    count_name: str = "run_count",
    sum_name: str = "run_sum",
) -> DataFrame:
    """Add the running count (and sum of ``value``) per key, inclusive, in ``order``.

    ``bucket`` defaults to 2^14-wide ranges of the first order column.  Rows that
    tie in ``order`` must be interchangeable (redelivered copies are).
    """
    keys = list(keys)
    order = list(order)
    b = bucket if bucket is not None else order_bucket(order[0])
    df, kcols = with_group_keys(df, keys)
    part = [*kcols, "__b"]
    w_local = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = df.withColumn("__b", b).withColumn("__lc", F.count(F.lit(1)).over(w_local))
    if value is not None:
        staged = staged.withColumn("__ls", F.sum(F.col(value)).over(w_local))

    aggs = [F.max("__lc").alias("__tc")]
    if value is not None:
        aggs.append(F.max_by("__ls", "__lc").alias("__ts"))
    # Totals of a key's earlier buckets, in two levels so no task scans all
    # buckets of a key: inside groups of 1024 buckets, then across groups.
    totals = staged.groupBy(*part).agg(*aggs).withColumn(
        "__sg", F.floor(F.col("__b") / F.lit(1024)).cast("bigint")
    )
    w_in = Window.partitionBy(*kcols, "__sg").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    w_groups = Window.partitionBy(*kcols).orderBy("__sg").rowsBetween(Window.unboundedPreceding, -1)
    inner = totals.select(
        *part, "__sg",
        F.coalesce(F.sum("__tc").over(w_in), F.lit(0)).alias("__ic"),
        *([F.sum("__ts").over(w_in).alias("__is")] if value is not None else []),
    )
    group_totals = totals.groupBy(*kcols, "__sg").agg(
        F.sum("__tc").alias("__gc"), *([F.sum("__ts").alias("__gs")] if value is not None else [])
    )
    outer = group_totals.select(
        *kcols, "__sg",
        F.coalesce(F.sum("__gc").over(w_groups), F.lit(0)).alias("__pc"),
        *([F.sum("__gs").over(w_groups).alias("__ps")] if value is not None else []),
    )
    joined = inner.join(outer, [*kcols, "__sg"])
    offset_cols = [(F.col("__pc") + F.col("__ic")).alias("__oc")]
    if value is not None:
        offset_cols.append(
            F.when(F.col("__ps").isNull(), F.col("__is"))
            .when(F.col("__is").isNull(), F.col("__ps"))
            .otherwise(F.col("__ps") + F.col("__is"))
            .alias("__os")
        )
    offsets = joined.select(*part, *offset_cols)
    out = staged.join(offsets, part, "left")
    out = out.withColumn(count_name, (F.col("__oc") + F.col("__lc")).cast("bigint"))
    if value is not None:
        out = out.withColumn(
            sum_name,
            F.when(F.col("__os").isNull(), F.col("__ls")).otherwise(F.col("__os") + F.col("__ls")),
        )
    return out.drop("__b", "__lc", "__ls", "__oc", "__os", *kcols)


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int = 3,
    value: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Cut each key's rows, in ``order``, into consecutive groups of ``size``.

    One row per complete group: ``keys, window_no`` (1-based), ``count`` and,
    with ``value``, ``total`` -- the group's values added in order.  An
    incomplete last group gives nothing.  Groups hold at most ``size`` rows.
    """
    numbered = running_totals(df, keys, order, bucket=bucket)
    numbered = numbered.withColumn(
        "window_no", ((F.col("run_count") - 1) / F.lit(size)).cast("bigint") + 1
    )
    if value is None:  # the row that fills a group stands for it
        return numbered.where(F.col("run_count") % size == 0).select(
            *keys, "window_no", F.lit(size).cast("bigint").alias("count"))
    items = F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("__v"))))
    grouped = numbered.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("count"), items.alias("__items"))
    items = F.col("__items")
    return grouped.where(F.col("count") == size).withColumn(
        "total",
        F.aggregate(F.slice(items, 2, size), items[0]["__v"], lambda acc, x: acc + x["__v"]),
    ).drop("__items")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str], bucket: Column, out: str = "previous"
) -> DataFrame:
    """Add the ``fields`` of the key's previous row in ``order`` as a struct, NULL for its first row.

    Each key is cut into buckets that follow ``order``.  A bucket's first row
    takes the last row of the key's bucket before it from a table with one row
    per key and bucket, so a hot key is spread over many tasks.  ``order``
    must hold no NULL; rows that tie in it may come in any order.
    """
    df, kcols = with_group_keys(df, keys)
    part = [*kcols, "__b"]
    row = F.struct(*fields)
    w_local = Window.partitionBy(*part).orderBy(*order)
    staged = df.withColumn("__b", bucket).withColumn("__no", F.row_number().over(w_local))
    staged = staged.withColumn(out, F.lag(row).over(w_local))
    last = staged.groupBy(*part).agg(F.max_by(row, "__no").alias("__last"))
    before = F.lag("__last").over(Window.partitionBy(*kcols).orderBy("__b")).alias("__before")
    joined = staged.join(last.select(*part, before), part, "left")
    first = F.col("__no") == 1
    return joined.withColumn(out, F.when(first, F.col("__before")).otherwise(F.col(out))).drop(*part, "__no", "__before")


def running_max_before(
    df: DataFrame,
    order_col: str,
    value: str,
    bucket: Column | None = None,
    out: str = "high_mark",
    unique: bool = False,
    keys: Sequence[str] = (),
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add the greatest ``value`` over rows strictly earlier in ``order_col``.

    One global order, or one for each of ``keys``, which hold no NULL.  It is
    split into order-range buckets: a window inside each bucket plus the
    maximum of all earlier buckets (a per-bucket table whose prefix maxima are
    taken within groups of buckets and across groups).  Rows equal in
    ``order_col`` must be one row; with ``unique`` such identical copies are
    dropped here, where they sit next to each other, instead of by a shuffle
    of their own.  NULL for the first row.

    The rows are needed for both steps, and by each user of the result.
    ``keep`` may persist them after the first step, so that ``df`` is read and
    sorted once; it also gets the table of earlier buckets.
    """
    b = bucket if bucket is not None else order_bucket(order_col)
    keys = list(keys)
    part = ["__b", *keys]
    w_order = Window.partitionBy(*part).orderBy(order_col)
    w_local = w_order.rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("__b", b)
    if unique:
        copy = F.coalesce(F.lag(order_col).over(w_order) == F.col(order_col), F.lit(False))
        staged = staged.withColumn("__copy", copy).where(~F.col("__copy")).drop("__copy")
    staged = keep(staged.withColumn("__lm", F.max(value).over(w_local)))
    # Maxima of earlier buckets, in two levels so no single task scans every
    # bucket: inside groups of 1024 buckets, then across the groups.
    per_bucket = staged.groupBy(*part).agg(F.max(value).alias("__bm")).withColumn(
        "__sb", F.floor(F.col("__b") / F.lit(1024)).cast("bigint")
    )
    w_in = Window.partitionBy("__sb", *keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    w_groups = Window.partitionBy(*keys).orderBy("__sb").rowsBetween(Window.unboundedPreceding, -1)
    group_prefix = per_bucket.groupBy("__sb", *keys).agg(F.max("__bm").alias("__gm")).select(
        "__sb", *keys, F.max("__gm").over(w_groups).alias("__go")
    )
    offsets = keep(
        per_bucket.select(*part, "__sb", F.max("__bm").over(w_in).alias("__io"))
        .join(group_prefix, ["__sb", *keys])
        .select(*part, F.greatest("__io", "__go").alias("__om"))
    )
    out_df = staged.join(offsets, part, "left")
    return out_df.withColumn(out, F.greatest(F.col("__lm"), F.col("__om"))).drop("__b", "__lm", "__om")
