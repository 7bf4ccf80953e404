"""Exact duplicates of a corpus that arrives in deliveries.

Every delivery is grouped by itself and then frozen as a snapshot: its distinct
texts as digests, and a small static filter for each bucket of them.  The
texts of a later delivery pass through the filters first.  Most new texts end
there; only the others are looked up in the exact buckets, and the bytes of
what is found there are compared.  Whole texts are read twice.  Those found in
several deliveries cross the network, others only in so far as millions of
such texts fill up the hash cells that tell them apart.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.fuse_filter import build_filter, may_contain
from eddy.llm.stored import stored

BUCKET_TEXTS = 1 << 18  # distinct texts behind one filter
CELLS = 1 << 20  # hash cells that tell which texts are to be compared


class Snapshot(NamedTuple):
    """Distinct texts of a delivery (``delivery, digest, doc_id, copies``) and the filters over them."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digest(text: str = "text"):
    """SHA-256 of a text's UTF-8 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def _keyed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)))


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Build the filters over a stored table of distinct texts, one for about ``BUCKET_TEXTS`` of them."""
    buckets = max(1, ceil(groups.count() / BUCKET_TEXTS))

    def build(rows: pa.Table) -> pa.Table:
        seed, segment, cells = build_filter(rows["key"].to_numpy().view(np.uint64))
        return pa.table({"bucket": rows["bucket"][:1], "seed": [seed], "segment": [segment],
                         "cells": pa.array([cells], pa.binary())})

    built = _keyed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment long, cells binary")
    return Snapshot(groups, stored(built, "text-filters"), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``groups`` whose texts may be in the snapshot, and few others."""
    # a delivery larger than the snapshot is dealt over several copies of each filter
    shares = max(1, ceil(groups.count() / (snapshot.buckets * BUCKET_TEXTS)))
    incoming = _keyed(groups, snapshot.buckets).withColumn("share", F.pmod(F.hash("digest"), F.lit(shares)))
    filters = snapshot.filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    names = groups.columns

    def check(rows: pa.Table, built: pa.Table) -> pa.Table:
        kept = rows.select(names)
        if not built.num_rows or not rows.num_rows:
            return kept.slice(0, 0)
        one = tuple(built[name][0].as_py() for name in ("seed", "segment", "cells"))
        return kept.filter(pa.array(may_contain(one, rows["key"].to_numpy().view(np.uint64))))

    return incoming.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share")).applyInArrow(check, groups.schema)


def _same_digest(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Screened texts and the snapshot's texts of the same digest, one row each."""
    passed = screen(groups, snapshot)
    known = snapshot.groups
    pairs = passed.alias("new").join(known.alias("old"), F.col("new.digest") == F.col("old.digest"))
    return pairs.select(F.explode(F.array(
        *(F.struct(*(F.col(f"{side}.{c}") for c in known.columns)) for side in ("new", "old")))).alias("row")).select("row.*")


def exact_duplicates(docs: DataFrame, deliveries: int = 3) -> DataFrame:
    """Find the documents with equal texts; of each group the largest ``doc_id`` stays.

    Texts are equal when all their bytes are; NULL counts as an empty text.
    The table is taken as ``deliveries`` parts of about equal size, each
    compared with the snapshots of those before.  A row without an id stays
    only if no equal text has one.  A row that occurs twice counts twice, and
    both stay or go.  Other columns are not read.

    Returns for every row ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(deliveries)).cast("int")
    rows = stored(docs.select("doc_id", text_digest().alias("digest"), part.alias("delivery")), "text-digests")
    groups = stored(rows.groupBy("delivery", "digest").agg(
        F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "text-groups")
    snapshots: list[Snapshot] = []
    found = []
    for number in range(deliveries):
        incoming = groups.where(F.col("delivery") == number)
        found += [_same_digest(incoming, snapshot) for snapshot in snapshots]
        if number < deliveries - 1:
            snapshots.append(take_snapshot(incoming))
    if found:
        repeated = stored(reduce(DataFrame.union, found).distinct(), "text-matches")
        groups = _merged(docs, groups, repeated)
    else:
        groups = groups.withColumnsRenamed({"doc_id": "keep_id", "copies": "group_size"})
    return rows.join(groups, ["delivery", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _merged(docs: DataFrame, groups: DataFrame, repeated: DataFrame) -> DataFrame:
    """Join the groups of different deliveries whose texts agree byte for byte."""
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), text_digest().alias("own"))
    # most other texts stay where they are: a broadcast list of at most CELLS numbers leaves them out
    cells = repeated.select(F.pmod(F.xxhash64("digest"), F.lit(CELLS)).alias("cell")).distinct()
    texts = texts.join(F.broadcast(cells), F.pmod(F.xxhash64("own"), F.lit(CELLS)) == F.col("cell"), "left_semi")
    texts = texts.hint("merge").join(repeated, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("digest")))
    # a row that occurs twice brings its text twice
    single = texts.select("delivery", "digest", "doc_id", "copies", "text").dropDuplicates(["delivery", "digest"])
    equal = Window.partitionBy("digest", "text")  # one row a delivery
    merged = single.select("delivery", "digest", F.max("doc_id").over(equal).alias("all_id"),
                           F.sum("copies").over(equal).alias("all_copies"), F.lit(True).alias("several"))
    return groups.join(merged, ["delivery", "digest"], "left").select(
        "delivery", "digest", F.when(F.col("several"), F.col("all_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"))
