"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted: one of target texts, known
to be good, and one of all raw texts.  A document's importance weight is the
ratio of its likelihoods, taken for a text of common length.  Gumbel noise on the
log weights turns the top k into a sample without replacement in proportion to
the weights.

Only quality should tell the two models apart.  Near copies therefore share the
weight of one text, however many there are, and raw texts are weighted so that every
language has the share that it has in the target.

N-grams are runs of characters and, since junk often repeats words that are
fine by themselves, the pattern of repetitions among four neighbouring words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.near_duplicates import shingle_sets
from eddy.llm.ngrams import SLOTS, gram_slots, sums_by_text
from eddy.llm.stored import stored
from eddy.llm.textblocks import blocks, byte_values, word_hashes

ORDERS = (3, 4)
MARGIN = 0.05  # of the log ratio per n-gram: how far below par a document may be to count as good
EFFECTIVE_GRAMS = 200  # every text is drawn as if it had so many n-grams, so its length does not matter
NO_GRAMS = -100.0  # stands for the log ratio per n-gram of texts without any, which are drawn last
_WORDS = byte_values(seed=61)
PRIOR = 10.0
_BINS = 1024


def _patterns(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, how often each repetition pattern occurs among its words."""
    for first, end, data, offsets in blocks(column):
        words, firsts = word_hashes(data, offsets, _WORDS)
        same = [np.concatenate([words[step:] == words[:-step], np.zeros(min(step, len(words)), bool)]) for step in (1, 2, 3)]
        pattern = same[0] + 2 * same[1] + 4 * same[2]
        for row in range(end - first):
            inner = pattern[firsts[row] : max(firsts[row + 1] - 3, firsts[row])]
            yield first + row, np.bincount(inner, minlength=8)


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest shingle of each text, which most near copies share; 0 for texts without words."""
    for batch in batches:
        least = np.zeros(batch.num_rows, dtype=np.uint64)
        for row, shingles in enumerate(shingle_sets(batch.column("text"))):
            least[row] = shingles[0] if len(shingles) else 0
        yield batch.drop_columns(["text"]).append_column("kin", pa.array(least.view(np.int64)))


def _model_texts(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every text that is not empty, with what it counts in the raw and in the target model.

    The texts of a group of near copies share the weight of one text, and so do those without words.
    """
    good = target.select("doc_id").distinct().withColumn("good", F.lit(1))
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text", lang).alias("row"), lang.alias("lang"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"), "text")
    rows = texts.mapInArrow(_least_shingles, texts.drop("text").withColumn("kin", F.lit(0).cast("long")).schema)
    rows = rows.where("size > 0").join(good, "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(0)))
    rows = stored(rows.groupBy("kin", "row", "lang", "size", "good").agg(F.count("*").alias("repeats")), "quality")
    groups = rows.groupBy("kin").agg(F.count("*").alias("texts"), F.sum("good").alias("good_texts")).where("texts > 1")
    rows = rows.join(groups, "kin", "left").withColumns({
        "part": 1 / F.coalesce("texts", F.lit(1)), "target": F.col("good") / F.greatest("good_texts", F.lit(1))})
    shares = rows.groupBy("lang").agg((F.sum(F.expr("size * target")) / F.sum(F.expr("size * part"))).alias("share"))
    counted = rows.join(F.broadcast(shares), "lang").select(
        "row", F.expr("share * part / repeats").alias("raw"), F.expr("target / repeats").alias("target"))
    return texts.select("row", "text").join(counted, "row").select("raw", "target", "text")


def _model_counts(texts: DataFrame) -> np.ndarray:
    """Weighted counts in the raw and the target model: the n-gram slots of each order, then the patterns."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(ORDERS) * SLOTS + 8))
        for batch in batches:
            shares = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            for first, end, data, offsets in blocks(batch.column(2)):
                lengths = np.diff(offsets)
                left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
                for at, order in enumerate(ORDERS):
                    slots = gram_slots(data, order)
                    whole = left[: len(slots)] >= order
                    for model, share in enumerate(shares[:, first:end]):
                        sums[model, at * SLOTS : (at + 1) * SLOTS] += np.bincount(
                            slots[whole], np.repeat(share, lengths)[: len(slots)][whole], minlength=SLOTS)
            for row, counts in _patterns(batch.column(2)):
                sums[:, -8:] += shares[:, row, None] * counts
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "n"])

    found = texts.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # at most one row a cell of the models
    counts = np.zeros(2 * (len(ORDERS) * SLOTS + 8))
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(2, -1)


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratio of every slot's count in the target to that in the raw texts.

    ``PRIOR`` counts on both sides pull rare slots towards 0, so a small target
    does not make unseen n-grams suspicious.  Rounding hides the order in which
    the counts were added.
    """
    raw, target = counts
    return np.round(np.log(target + PRIOR) - np.log(raw + PRIOR), 6)


def _weights(ratios: np.ndarray, patterns: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, grams = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for first, end, data, offsets in blocks(batch.column(1)):
                for at, order in enumerate(ORDERS):
                    total, n = sums_by_text(ratios[at][gram_slots(data, order)], offsets, order)
                    weight[first:end] += total
                    grams[first:end] += n
            for row, counts in _patterns(batch.column(1)):
                weight[row] += counts @ patterns
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weight), pa.array(grams)], names=["doc_id", "log_weight", "n_grams"])

    return weigh


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Log likelihood ratio of every document between target texts and all texts.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` the ``doc_id`` of
    documents known to be good.  If ``docs`` has a ``lang`` column, languages
    that are rare in the target are not held against a text.  Returns
    ``doc_id``, ``log_weight`` and ``n_grams``; NULL and empty texts have a log
    weight of 0.
    """
    ratios = _log_ratios(_model_counts(_model_texts(docs, target)))
    return docs.select("doc_id", "text").mapInArrow(
        _weights(ratios[:-8].reshape(len(ORDERS), SLOTS), ratios[-8:]), "doc_id long, log_weight double, n_grams long")


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest ``key``, found by narrowing its range with histograms."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        place = F.floor((F.col("key") - low) / ((high - low) / _BINS))
        bins = keys.where(F.col("key").between(low, high)).groupBy(F.least(place, F.lit(_BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(docs: DataFrame, target: DataFrame, k: int | None = None) -> DataFrame:
    """Draw ``k`` documents in proportion to their importance weights.

    Weights are compared per n-gram, so neither long nor short texts have an
    advantage.  Without ``k``, as many are drawn as look like target text: those
    whose log ratio per n-gram is above ``-MARGIN``.  The noise depends on
    ``doc_id`` alone, so a repeated run draws the same sample; rows that tie with
    the last one drawn are drawn too, and a ``k`` of at least the number of rows
    draws all.  Returns ``doc_id``, ``log_weight``, ``key`` (the weight at common
    length, with noise) and ``selected`` for every row.
    """
    weights = importance_weights(docs, target)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = F.when(F.col("n_grams") > 0, F.col("log_weight") / F.col("n_grams")).otherwise(NO_GRAMS)
    keys = weights.withColumn("ratio", ratio).withColumn("key", EFFECTIVE_GRAMS * F.col("ratio") - F.log(-F.log(uniform)))
    keys = stored(keys, "quality")
    if k is None:
        k = keys.where(F.col("ratio") > -MARGIN).count()
    rows = keys.count()
    drawn = F.lit(k >= rows) if k == 0 or k >= rows else F.col("key") >= _kth_largest(keys, k)
    return keys.select("doc_id", "log_weight", "key", drawn.alias("selected"))


def keep_selected(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Keep the documents that :func:`resample` draws, with all columns; rows without a ``doc_id`` are dropped."""
    drawn = resample(docs, target).where("selected").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
