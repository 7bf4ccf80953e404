"""Hashed character n-gram counts and scores over whole tables.

A model holds one count for each of ``SLOTS`` hash slots, order and class, so
its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.textblocks import RangeHasher, blocks, byte_values

SLOTS = 1 << 16


def gram_slots(data: np.ndarray, order: int, lower_case: bool = False, slots: int = SLOTS) -> np.ndarray:
    """The slot of every run of ``order`` bytes of a block, by its start."""
    hashes = RangeHasher(data, byte_values(lower_case, seed=50 + order)).fixed(order)
    return (hashes & np.uint64(slots - 1)).astype(np.int64)


def sums_by_text(values: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the n-gram values of each text of a block."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    first = np.minimum(offsets[:-1], len(values))
    end = np.maximum(np.minimum(offsets[1:] - order + 1, len(values)), first)
    return total[end] - total[first], end - first


def class_counts(docs: DataFrame, classes: int, orders: Sequence[int]) -> np.ndarray:
    """Count the n-grams of all texts by class.

    ``docs`` has ``class`` (0 to ``classes`` - 1; NULL rows are left out) and
    ``text``.  Each task sends its sums, not its n-grams.  Returns an array of
    counts by order, class and slot.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(orders), classes * SLOTS), dtype=np.int64)
        for batch in batches:
            kinds = batch.column(0).cast(pa.int64()).fill_null(-1).to_numpy()
            for first, end, data, offsets in blocks(batch.column(1)):
                ends = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
                kind = np.repeat(kinds[first:end], np.diff(offsets))
                for at, order in enumerate(orders):
                    slots = gram_slots(data, order)
                    whole = (ends[: len(slots)] >= order) & (kind[: len(slots)] >= 0)
                    sums[at] += np.bincount(
                        (slots + kind[: len(slots)] * SLOTS)[whole], minlength=sums.shape[1])
        flat = sums.ravel()
        for start in range(0, len(flat), SLOTS):
            cells = np.flatnonzero(flat[start : start + SLOTS]) + start
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], names=["cell", "n"])

    found = docs.select("class", "text").mapInArrow(count, "cell long, n long")
    table = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # at most one row a cell of the model
    counts = np.zeros(len(orders) * classes * SLOTS, dtype=np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(len(orders), classes, SLOTS)


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log probability of every slot in its class, with one count added to each."""
    return np.log(counts + 1.0) - np.log(counts.sum(axis=-1, keepdims=True) + counts.shape[-1])
