"""Repeated passages in a corpus, found by grouping equal strings by fingerprint.

A byte is repeated if a string of ``length`` bytes that covers it also starts
somewhere else.  A suffix array with longest previous factors would tell the
same, but needs many times the corpus on disk.  Only matches of at least
``length`` bytes matter, so strings of that length are grouped instead; the
smallest position in a group is the first copy:

1. Every window of ``length`` bytes is assigned to its anchor, the smallest of
   the short strings inside it, a choice that depends on its content alone.
   Windows with one anchor lie side by side and form a stretch.  Equal windows
   have equal anchors, so stretches with an anchor of their own drop out.
2. Equal stretches form a class.  All windows of its later members have an
   earlier match; its first member stands for it from here on.
3. Stretches that share their anchor but are not equal are cut into strips of
   ``STRIP`` windows, at places counted from the anchor.  All windows of a
   strip hold the strip's core; steps 1 and 2 are repeated with it as anchor.
4. What is still open is cut into single strings of ``length`` bytes, and each
   group of equal ones yields its first position.

Counts and minima combine before each shuffle, so a passage that half of the
corpus shares is no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.stored import stored
from eddy.llm.textblocks import BLOCK_BYTES, RangeHasher, byte_values, utf8

LENGTH = 200
ANCHOR = 50
STRIP = 16
_ANCHORS = byte_values(seed=21)
_SUFFIXES = byte_values(seed=22)
_PLACE_BITS = np.uint64(23)


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest of every ``span`` consecutive hashes, the first one on ties."""
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of bounded size that hold every window once."""
    total = int(offsets[-1])
    for start in range(0, total, BLOCK_BYTES):
        yield start, min(start + BLOCK_BYTES + length - 1, total)


def _stretches(length: int):
    """Cut texts into stretches: runs of windows with one anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("row_id").to_numpy()
            for begin, end in _pieces(offsets, length):
                part = data[begin:end]
                if len(part) < length:
                    continue
                anchors = RangeHasher(part, _ANCHORS)
                marks = anchors.fixed(ANCHOR)
                anchor = _anchors(marks, length - ANCHOR + 1)
                starts = np.arange(begin, begin + len(anchor))
                row = np.searchsorted(offsets, starts, "right") - 1
                whole = starts + length <= offsets[row + 1]
                new = np.ones(len(anchor), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new & whole)
                # a run ends where the next one begins or where its text has no whole window left
                last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
                if not len(first):
                    continue
                content = RangeHasher(part, _SUFFIXES)(first, last + length - 1)
                content += anchors(first, last + length - 1) << np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[anchor[first]].view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(ids[row[first]]), pa.array(first + begin - offsets[row[first]]),
                     pa.array((last - first).astype(np.int32)), pa.array((first - anchor[first]).astype(np.int32))],
                    names=["anchor", "content", "row_id", "start", "windows", "shift"])

    return cut


def _strips(length: int, width: int):
    """Cut the listed stretches of each text into strips of ``width`` windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("row_id").to_numpy()
            lists = batch.column("stretches")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            fields = lists.flatten()
            start, windows, shift = (fields.field(k).to_numpy().astype(np.int64) for k in ("start", "windows", "shift"))
            begin = offsets[row] + start
            done = 0
            while done < len(row):
                # stretches are in order, so a run of them lies in one part of the buffer
                upto = max(int(np.searchsorted(begin, begin[done] + BLOCK_BYTES)), done + 1)
                own = slice(done, upto)
                low, high = int(begin[done]), int((begin[own] + windows[own]).max()) + length - 1
                one, other = (RangeHasher(data[low:high], v) for v in (_SUFFIXES, _ANCHORS))
                phase = shift[own] % width
                count = (phase + windows[own] + width - 1) // width
                owner = np.repeat(np.arange(done, upto), count)
                step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                first = np.maximum(step * width - phase[owner - done], 0)
                last = np.minimum((step + 1) * width - phase[owner - done], windows[owner])
                at, end = begin[owner] + first - low, begin[owner] + last - low
                content = one(at, end + length - 1) + (other(at, end + length - 1) << np.uint64(1))
                # where the whole strip begins, also if this one is cut: both must have the same core
                place = begin[owner] + step * width - phase[owner - done] - low
                core = one(place + width - 1, place + length) if width > 1 else content
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[row[owner]]),
                     pa.array(start[owner] + first), pa.array((last - first).astype(np.int32)),
                     pa.array((shift[owner] + first).astype(np.int32))],
                    names=["anchor", "content", "row_id", "start", "windows", "shift"])
                done = upto

    return cut


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Byte spans of every text that repeat elsewhere in the corpus.

    ``docs`` needs ``row_id`` (a number for each distinct row; rows that share
    it count as copies) and ``text``.  With ``keep_first`` a string is repeated
    only where an earlier one exists, in the order of ``row_id`` and position;
    otherwise all its places count.  Matches may overlap and never cross a
    text's end.  Returns ``row_id`` and ``spans``, the sorted, disjoint
    ``[start, end)`` byte ranges, for texts that have any.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    docs = docs.select("row_id", "text")
    schema = "anchor long, content long, row_id long, start long, windows int, shift int"
    place = F.struct("row_id", "start")
    found = stored(docs.mapInArrow(_stretches(length), schema), "repeated-passages")
    covered = []
    for width in (STRIP, 1, None):
        # written first, so that the join reads two plain shuffles and Spark can split a hot anchor's rows
        shared = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                        "repeated-passages")
        found = stored(found.join(shared, "anchor"), "repeated-passages")
        classes = stored(found.groupBy("anchor", "content").agg(
            F.count("*").alias("members"), F.min(place).alias("head"), F.first("windows").alias("windows"),
            F.first("shift").alias("shift")), "repeated-passages")
        copies = found.join(classes.where("members > 1").select("anchor", "content", "head"), ["anchor", "content"])
        if keep_first:
            copies = copies.where(place > F.col("head"))
        covered.append(copies.select("row_id", "start", "windows"))
        if width:
            mixed = stored(classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                           "repeated-passages")
            lists = classes.join(mixed, "anchor").groupBy("head.row_id").agg(F.sort_array(F.collect_list(
                F.struct("head.start", "windows", "shift"))).alias("stretches"))
            found = stored(docs.dropDuplicates(["row_id"]).join(lists, "row_id").select(
                "row_id", "text", "stretches").mapInArrow(_strips(length, width), schema), "repeated-passages")
    return reduce(DataFrame.union, covered).groupBy("row_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")).mapInArrow(
        _merged(length), "row_id long, spans array<struct<start: long, end: long>>")


def _merged(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            fields = lists.flatten()
            start = fields.field("start").to_numpy()
            end = start + fields.field("windows").to_numpy() + length - 1
            order = np.lexsort((start, row))
            row, start, end = row[order], start[order], end[order]
            # one running maximum serves all rows when each row gets its own range of numbers
            shift = row * (int(end.max(initial=0)) + 1)
            reach = np.maximum.accumulate(end + shift) if len(end) else end
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | ((start + shift)[1:] > reach[:-1])
            firsts = np.flatnonzero(new)
            lasts = np.append(firsts[1:], len(row))[: len(firsts)] - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(start[firsts]), pa.array((reach - shift)[lasts])], names=["start", "end"])
            ends = np.searchsorted(row[firsts], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.ListArray.from_arrays(pa.array(ends), spans)], names=["row_id", "spans"])

    return merge


def _cut_out(text: bytes, spans: list[dict] | None, whole_characters: bool) -> bytes:
    kept, done = [], 0
    for span in spans or ():
        start, end = span["start"], span["end"]
        if whole_characters:  # leave characters alone that are only partly repeated
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        kept.append(text[done:start])
        done = end
    kept.append(text[done:])
    return b"".join(kept)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("spans")
        rows = []
        for k in range(batch.num_rows):
            text, own = (texts[k].as_py() or "").encode(), spans[k].as_py()
            kept = _cut_out(text, own, whole_characters=False)
            rows.append((len(text), len(text) - len(kept), len(own or ()), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("spans")
        kept = [_cut_out((texts[k].as_py() or "").encode(), spans[k].as_py(), whole_characters=True).decode()
                for k in range(batch.num_rows)]
        yield batch.select(["row_id"]).append_column("text", pa.array(kept, pa.string()))


def _row_id() -> Column:
    """``doc_id``, which orders the rows; where it is NULL, a hash of the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("no id")))


def repeated_passage_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text once all repeated strings of ``length`` bytes are cut out.

    ``docs`` needs ``doc_id``, which must not stand for different texts, and
    ``text``; a NULL text counts as empty.  Rows that repeat a ``doc_id``, or
    have none and equal texts, count as copies of each other.  Returns a row for every row of ``docs``: ``doc_id``, ``n_bytes``
    of the UTF-8 text, ``n_removed`` bytes, ``n_spans`` (maximal removed runs)
    and ``kept_sha256``, the lower-case hex digest of the remaining bytes.
    """
    rows = docs.select("doc_id", "text", _row_id().alias("row_id"))
    spans = repeated_spans(rows, length)
    return rows.join(spans, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut later copies of repeated passages out of the texts and keep the first.

    All columns of ``docs`` stay; ``text`` is shortened where passages repeat,
    always by whole characters, and ``n_chars``, if there, is its new length.
    Texts that consist of copies only become empty.  The first copy is that with
    the smallest ``doc_id``; rows without one have no fixed place in this order.
    """
    rows = docs.select(_row_id().alias("row_id"), "text")
    spans = repeated_spans(rows, length, keep_first=True)
    changed = rows.join(spans, "row_id").mapInArrow(
        _shortened, "row_id long, text string").toDF("__row", "__text").dropDuplicates(["__row"])
    joined = docs.join(changed, _row_id() == F.col("__row"), "left")
    text = F.coalesce("__text", "text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select([new.get(c, F.col(c)).alias(c) for c in docs.columns])
