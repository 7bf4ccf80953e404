"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A document's set holds its distinct five-word shingles.  One permutation
scatters the shingles, a second one gives all signature coordinates: for
coordinate k its input is shifted circularly by k.  Documents that agree in
all coordinates of a band meet in a bucket; a link counts only if the whole
sets of both documents are similar enough.

Equal sets form one class, which is compared through its first document, so
thousands of copies cost one.  In a bucket every class is compared with the
bucket's most central class.  Classes outside the bucket's main component are
then compared with all members of other components, unless so many of their
shingles occur in no other candidate that no link is possible.  A bucket of
copies of one text therefore costs about one comparison a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.stored import stored
from eddy.llm.textblocks import blocks, byte_values, constants, mix, word_hashes

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 7  # a pair with similarity 0.85 shares no band in 4 of a million cases
_WORDS = byte_values(lower_case=True)
_PLACES = constants(SHINGLE_WORDS, 7)
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
_BANDS = constants(ROWS, 11)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as one
    shingle; a text without words, or NULL, has none.
    """
    for _, _, data, offsets in blocks(column):
        words, firsts = word_hashes(data, offsets, _WORDS)
        windows = max(len(words) - SHINGLE_WORDS + 1, 0)
        shingles = np.zeros(windows, dtype=np.uint64)
        for place, factor in enumerate(_PLACES):
            shingles += words[place : place + windows] * factor
        shingles = mix(shingles)
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if end - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first : end - SHINGLE_WORDS + 1])
            else:
                yield mix((words[first:end] * _PLACES[: end - first]).sum(keepdims=True)) if end > first else words[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a shingle set: ``BANDS * ROWS`` 32-bit minima."""
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(scattered), 1024):
        x = scattered[None, start : start + 1024] + _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.zeros(batch.num_rows, dtype=np.int64)
        keys = np.zeros((batch.num_rows, 2), dtype=np.uint64)
        minima = np.zeros((batch.num_rows, BANDS, ROWS), dtype=np.uint64)
        for row, shingles in enumerate(shingle_sets(batch.column(1))):
            sizes[row] = len(shingles)
            keys[row] = shingles.sum(), mix(shingles).sum()
            minima[row] = signature(shingles).reshape(BANDS, ROWS)
        bands = mix((minima * _BANDS).sum(axis=2) + constants(BANDS, 13))
        ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *(pa.array(keys[:, k].view(np.int64)) for k in (0, 1)),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
            names=["doc_id", "n_shingles", "set_1", "set_2", "bands"])


def _confirmed(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, dtype=bool)
            pairs = zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))
            for row, (a, b) in enumerate(pairs):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                similar[row] = 100 * shared >= threshold * (len(a) + len(b) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return confirm


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles in enumerate(shingle_sets(batch.column("text"))):
            ids = pa.repeat(batch.column("doc_id")[row], len(shingles))
            yield pa.RecordBatch.from_arrays([ids, pa.array(shingles.view(np.int64))], names=["first_id", "shingle"])


def _own_shingles(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """How many shingles each of the given documents shares with none of the others."""
    texts = docs.join(ids, F.col("doc_id") == F.col("first_id"), "left_semi")
    shingles = texts.mapInArrow(_shingle_rows, "first_id long, shingle long")
    alone = shingles.groupBy("shingle").agg(F.min("first_id").alias("first_id"), F.max("first_id").alias("last_id"))
    return alone.where("first_id = last_id").groupBy("first_id").agg(F.count("*").alias("own"))


def _links(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose whole shingle sets have ``threshold`` percent in common."""
    texts = docs.select("doc_id", "text")
    with_a = pairs.join(texts.toDF("a", "text_a"), "a")
    with_both = with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return with_both.mapInArrow(_confirmed(threshold), "a long, b long")


def near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Two documents are linked if their sets' intersection has at least
    ``threshold`` percent of the size of their union; texts without words link
    with nothing.  Returns a row for every row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included) and ``kept`` (it is that document).  Rows that
    repeat a ``doc_id`` with another text are linked by their id; rows without
    a ``doc_id`` belong to no group and have a NULL ``kept``; an empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"), "near-duplicates")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    members = stored(classes.select("first_id", "size", F.explode("bands").alias("band")), "near-duplicates")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(shared, "band"), "near-duplicates")
    # the text that most others were copied from agrees with them in most bands
    central = shared.groupBy("first_id").agg(F.sum("n").alias("weight"))
    weighed = shared.join(central, "first_id")
    heads = weighed.groupBy("band").agg(
        F.max(F.struct("weight", (-F.col("first_id")).alias("minus_id"), "size")).alias("head"))
    heads = heads.select("band", F.struct((-F.col("head.minus_id")).alias("first_id"), "head.size").alias("head"))
    buckets = stored(shared.select("band", "first_id", "size").join(heads, "band"), "near-duplicates")

    alike_size = f"100 * least(size, {{0}}) >= {threshold} * greatest(size, {{0}})"
    pairs = buckets.where("first_id <> head.first_id").where(alike_size.format("head.size"))
    pairs = pairs.select(F.col("head.first_id").alias("a"), F.col("first_id").alias("b")).distinct()
    near = stored(_links(pairs, docs, threshold), "near-duplicates")

    grouped = connected_components(near)
    placed = buckets.join(grouped.toDF("first_id", "part"), "first_id", "left")
    placed = placed.withColumn("part", F.coalesce("part", "first_id")).drop("head")
    # only buckets whose members lie in several components can hold more links
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                       F.min("size").alias("least"), F.mode("part").alias("main"))
    placed = stored(placed.join(split.where("low < high"), "band").drop("low", "high"), "near-duplicates")
    own = _own_shingles(placed.select("first_id").distinct(), docs)
    open_to = placed.join(own, "first_id", "left").withColumn("common", F.expr("size - coalesce(own, 0)"))
    # a pair shares at most what either side has in common with anyone
    possible = f"100 * {{0}} >= {threshold} * (size + {{1}} - {{0}})"
    open_to = stored(open_to.where(possible.format("common", "greatest(least, common)")), "near-duplicates")
    # a pair that meets in several bands is compared in the first of them
    met = open_to.groupBy("first_id").agg(F.collect_set("band").alias("bands"))
    open_to = stored(open_to.join(met, "first_id"), "near-duplicates")
    apart = open_to.where("part <> main").select(
        "band", F.col("first_id").alias("other"), F.col("part").alias("other_part"),
        F.col("size").alias("other_size"), F.col("common").alias("other_common"),
        F.col("bands").alias("other_bands"))
    rest = open_to.join(apart, "band").where("part <> other_part")
    rest = rest.where(possible.format("least(common, other_common)", "other_size"))
    rest = rest.where("band = array_min(array_intersect(bands, other_bands))")
    rest = rest.select(F.least("first_id", "other").alias("a"), F.greatest("first_id", "other").alias("b")).distinct()
    rest = rest.join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    near = near.union(_links(rest, docs, threshold))

    # rows of one class hang together, and so do rows that share an id
    ids = classes.select("set_1", "set_2", "first_id")
    rows = filled.select("doc_id", "set_1", "set_2").join(ids, ["set_1", "set_2"]).select("doc_id", "first_id")
    copies = rows.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    parts = connected_components(near.union(copies)).toDF("doc_id", "component_id")
    found = sketches.select("doc_id", "n_shingles").join(parts, "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id")).withColumn(
        "kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Keep the first document of every group of near-duplicates, with all columns.

    Rows that repeat a kept ``doc_id`` are dropped too, so one row of each
    group stays.  Rows without a ``doc_id`` are dropped.
    """
    kept = near_duplicates(docs, threshold).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
