"""Fill-in-the-middle examples: texts cut in three and put in another order, reversibly.

A text is cut at two line borders into prefix, middle and suffix.  The example
shows the suffix before the middle, so that a model learns to fill gaps.  All
texts of a batch are rewritten at once: the bytes of a part move by the same
distance, so differences between neighbouring parts, written where a part
begins, add up to the distance of every byte.  The way back reads the same
distances off the markers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eddy.llm.textblocks import blocks

PLAIN, PSM, SPM = 0, 1, 2
FORMS = ("plain", "psm", "spm")


class Markers(NamedTuple):
    """Strings before the parts.  No marker may begin with the end of another or of itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> list[bytes]:
        """The markers as bytes, after a check that they can always be found again."""
        found = [m.encode() for m in self]
        for one in found:
            for other in found:
                ends = range(1, min(len(one), len(other)) + (one is not other))
                if not one or any(one[-k:] == other[:k] for k in ends) or (one is not other and one in other):
                    raise ValueError(f"markers must not be empty, overlap or hold each other: {tuple(self)}")
        return found


def _places(data: np.ndarray, offsets: np.ndarray, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where ``mark`` occurs inside single texts of a block, and in which text."""
    n = max(len(data) - len(mark) + 1, 0)
    at = np.flatnonzero(data[:n] == mark[0])
    for k in range(1, len(mark)):
        at = at[data[at + k] == mark[k]]
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + len(mark) <= offsets[row + 1]
    return at[inside], row[inside]


def _shifts(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The distance that every byte moves, from the start and target of each part, in order."""
    steps = np.diff(targets - starts, prepend=0)
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, steps)  # an empty part starts where the next one does
    return np.cumsum(change[:-1])


def _line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text and the bytes at which prefix and middle end."""
    ends = np.flatnonzero(data == 10) + 1
    first = np.searchsorted(ends, offsets[:-1], side="right")
    whole = np.searchsorted(ends, offsets[1:], side="right") - first
    filled = np.diff(offsets) > 0
    open_end = np.zeros(len(filled), dtype=bool)
    open_end[filled] = data[offsets[1:][filled] - 1] != 10
    lines = whole + open_end
    units = np.sort(draws[:2] % (lines + 1), axis=0)
    ends = np.append(ends, 0)
    cuts = np.where(units > whole, offsets[1:], ends[np.minimum(first + units - 1, len(ends) - 1)])
    return lines, np.where(units == 0, offsets[:-1], cuts)


def _lengths(form: np.ndarray, a: np.ndarray, b: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             marks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the outputs, the target of every part in text order, and the place of every marker."""
    p, s, m = (np.where(form == PLAIN, 0, len(mark)) for mark in marks)
    sizes = (ends - starts) + p + s + m
    out = np.concatenate([[0], np.cumsum(sizes)])
    base, spm = out[:-1], form == SPM
    at_suffix = np.where(spm, base, base + p + (a - starts))
    at_prefix = np.where(spm, base + s + (ends - b), base)
    at_middle = base + p + s + (a - starts) + (ends - b)
    # an unchanged text is all prefix; its other parts are empty and end it
    targets = np.stack([at_prefix + p, at_middle + m, at_suffix + s], axis=1)
    return out, targets, np.stack([at_prefix, at_suffix, at_middle])


def _rewrite(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int, spm_rate: int, marks: list[bytes]):
    """Cut and reorder the texts of a block."""
    starts, ends = offsets[:-1], offsets[1:]
    lines, (a, b) = _line_cuts(data, offsets, draws)
    form = np.where(draws[3] % 100 < spm_rate, SPM, PSM)
    form[(starts == ends) | (draws[2] % 100 >= rate)] = PLAIN
    for mark in marks:
        form[_places(data, offsets, mark)[1]] = PLAIN
    a, b = np.where(form == PLAIN, ends, a), np.where(form == PLAIN, ends, b)
    out, targets, places = _lengths(form, a, b, starts, ends, marks)
    parts = np.stack([starts, a, b], axis=1)
    moved = np.zeros(out[-1], dtype=np.uint8)
    moved[np.arange(len(data)) + _shifts(parts.ravel(), targets.ravel(), len(data))] = data
    changed = form != PLAIN
    for mark, at in zip(marks, places):
        moved[at[changed][:, None] + np.arange(len(mark))] = np.frombuffer(mark, dtype=np.uint8)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    return lines, form, letters[a] - letters[starts], letters[b] - letters[a], moved, out


def _restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, marks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts that the outputs of a block were made from."""
    starts, ends = offsets[:-1], offsets[1:]
    at = np.stack([starts] * 3)
    for k, mark in enumerate(marks):
        places, rows = _places(data, offsets, mark)
        at[k][rows] = places  # each marker occurs once in a changed text
    p, s, m = (np.where(form == PLAIN, 0, len(mark)) for mark in marks)
    first = np.stack([at[0] + p, at[2] + m, at[1] + s])  # prefix, middle and suffix in the output
    last = np.stack([np.where(form == SPM, at[2], at[1]), ends, np.where(form == SPM, at[0], at[2])])
    first[:, form == PLAIN], last[:, form == PLAIN] = ends[form == PLAIN], ends[form == PLAIN]
    first[0] = np.where(form == PLAIN, starts, first[0])
    sizes = (last - first).T
    begins = np.concatenate([[0], np.cumsum(sizes.ravel())])
    source = np.arange(begins[-1]) + _shifts(begins[:-1], first.T.ravel(), begins[-1])
    return data[source], begins[::3]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   markers: Markers = Markers()) -> DataFrame:
    """Turn every row of ``doc_id`` and ``text`` into a fill-in-the-middle example.

    Cuts fall between lines and follow from ``seed`` and ``doc_id`` alone, so a
    rerun gives the same examples; rows with the same id are cut alike.
    ``rate`` percent of the texts are changed, ``spm_rate`` percent of these
    with the suffix first (``spm``) and the others with the prefix first
    (``psm``).  NULL and empty texts, and texts that hold a marker, stay as
    they are (``plain``).  A NULL id counts as an empty one.

    Returns ``doc_id, lines, form, prefix_chars, middle_chars, output``; the
    lengths, in code points, are NULL for plain texts.
    """
    marks = markers.encoded()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for first, end, data, offsets in blocks(batch.column(1)):
                lines, form, prefix, middle, moved, out = _rewrite(data, offsets, drawn[:, first:end], rate, spm_rate, marks)
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(lines), pa.array(FORMS).take(pa.array(form)),
                     pa.array(prefix, mask=plain), pa.array(middle, mask=plain), _texts(moved, out)],
                    names=["doc_id", "lines", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        rewrite, f"doc_id {kind}, lines long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """Add ``restored``, the exact text that ``output`` and ``form`` came from (empty for NULL texts)."""
    marks = markers.encoded()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = pa.compute.index_in(batch.column("form"), pa.array(FORMS)).to_numpy()
            for first, end, data, offsets in blocks(batch.column("output")):
                text, begins = _restore(data, offsets, forms[first:end], marks)
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, _texts(text, begins)], names=[*rows.schema.names, "restored"])

    kept = examples.drop("restored")
    return kept.mapInArrow(restore, StructType([*kept.schema.fields, StructField("restored", StringType())]))


def example_digests(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Sizes and checksums of every document's example and of the text restored from it."""
    examples = restore_texts(fill_in_middle(docs, seed))
    return examples.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
