"""Toxicity scores from a character n-gram classifier with naive Bayes features.

Features are the distinct character n-grams of a text, each scaled by its log
count ratio between toxic and other labelled texts.  Short n-grams find whole
words, long ones also word stems whose endings change.  Ratios and a logistic
regression on the scaled features are fitted on a bounded number of labelled
texts, which are picked by id before any text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.ngrams import gram_slots
from eddy.llm.stored import stored
from eddy.llm.textblocks import blocks

ORDERS = (5, 8)  # bytes in an n-gram
SLOTS = 1 << 20
LABELLED = 10_000  # labelled rows that the model is fitted on, at most
STEPS = 40
LEAST = 5  # texts that an n-gram must occur in to count
RATIO = 1.5  # log ratio from which an n-gram counts


def _hits(column: pa.Array, wanted: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The distinct wanted n-grams of every text, upper and lower case alike.

    Yields (first row, end row, row within these, slot) for each block of texts.
    """
    for first, end, data, offsets in blocks(column):
        row = np.repeat(np.arange(end - first), np.diff(offsets))
        found = []
        for order in ORDERS:
            slots = gram_slots(data, order, lower_case=True, slots=SLOTS)
            at = np.flatnonzero(wanted[slots] & (row[: len(slots)] == row[order - 1 :]))
            found.append(row[at] * SLOTS + slots[at])
        cells = np.unique(np.concatenate(found))
        yield first, end, cells // SLOTS, cells % SLOTS


def _text_counts(labelled: DataFrame) -> np.ndarray:
    """In how many texts of each label every n-gram occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * SLOTS, dtype=np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for first, end, row, slots in _hits(batch.column(1), np.ones(SLOTS, dtype=bool)):
                sums += np.bincount(toxic[first:end][row] * SLOTS + slots, minlength=2 * SLOTS)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "n"])

    found = labelled.select("toxic", "text").mapInArrow(count, "cell long, n long")
    # n-grams of few texts are left out here already, so that little reaches the driver
    total = F.sum(F.sum("n")).over(Window.partitionBy(F.col("cell") % SLOTS))
    table = found.groupBy("cell").agg(F.sum("n").alias("n"), total.alias("both")).where(F.col("both") >= LEAST).toArrow()
    counts = np.zeros(2 * SLOTS)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()  # at most one row a slot and label
    return counts.reshape(2, SLOTS)


def _regression(slots: np.ndarray, row: np.ndarray, toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled features by gradient steps with running moments."""
    weights, first, second, bias = np.zeros(SLOTS), np.zeros(SLOTS), np.zeros(SLOTS), -2.0
    scale = ratios[slots]
    for step in range(1, STEPS + 1):
        odds = np.clip(np.bincount(row, weights[slots] * scale, minlength=len(toxic)) + bias, -30, 30)
        error = (1 / (1 + np.exp(-odds)) - toxic) / len(toxic)
        slope = np.bincount(slots, error[row], minlength=SLOTS) * ratios + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        weights -= 0.03 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= 0.05 * error.sum()
    return weights * ratios, bias


def train_toxicity(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on a bounded table of ``toxic`` (0 or 1) and ``text``.

    Without rows of both labels no text is called toxic.  Returns the weight
    of every n-gram slot and the bias.
    """
    clean, toxic = _text_counts(labelled)
    sizes = dict(labelled.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return np.zeros(SLOTS), -2.0
    ratios = np.log((toxic + 1) / sizes[1]) - np.log((clean + 1) / sizes[0])
    ratios[(clean + toxic < LEAST) | (abs(ratios) < RATIO)] = 0
    used = ratios != 0

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, row, slots in _hits(batch.column(1), used):
                ends = np.searchsorted(row, np.arange(end - first + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots, pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], lists], names=["toxic", "slots"])

    sample = labelled.select("toxic", "text").mapInArrow(listed, "toxic int, slots array<long>").toArrow().to_pandas()
    lists = sample["slots"].tolist()
    row = np.repeat(np.arange(len(lists)), [len(slots) for slots in lists])
    return _regression(np.concatenate(lists).astype(np.int64), row, sample["toxic"].to_numpy(dtype=float), ratios)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The probability of being toxic for every row of ``doc_id`` and ``text``.

    NULL and empty texts get the score of a text without n-grams.  Returns
    ``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    weights, bias = model[0].astype(np.float32), model[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, row, slots in _hits(batch.column(1), weights != 0):
                odds = np.bincount(row, weights[slots], minlength=end - first) + bias
                scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw the held-out labels.

    The model is fitted on the ``LABELLED`` labels whose hashed ids come first
    and that are 0 or 1; a row repeated in ``labels`` counts once, one repeated
    in ``docs`` as often as it occurs.  Without labels no text is called toxic.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row
    of ``docs``, none for an empty table.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # texts stay where they are
    model = train_toxicity(stored(labelled.select("toxic", "text"), "labelled-texts"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
