"""Languages of web pages from several kinds of evidence.

Four things speak for a language: the page's text, judged by character n-gram
models; the language that its markup declares; the suffix of its address; and
what other pages of its host are written in.  Each gives a probability, and
their product, normalised, is the result.  How far declarations and suffixes
can be trusted is counted from the pages themselves, with the text's verdict as
the measure; host counts are smoothed by those of the host's domain, and these
by those of all pages.  In all of these counts a page itself is left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.ngrams import class_counts, gram_slots, log_shares, sums_by_text
from eddy.llm.stored import stored
from eddy.llm.textblocks import blocks

ORDERS = (2, 3)
EFFECTIVE_GRAMS = 50  # a text counts as at most so many independent n-grams, since neighbours overlap
PRIOR = 2.0  # pages that the wider group counts as, next to a group's own pages


def visible_text(html: Column) -> Column:
    """A page's text: no scripts, styles, comments, navigation or tags."""
    cut = r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->"
    text = F.regexp_replace(F.coalesce(html, F.lit("")), cut, " ")
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", " "), r"&[a-zA-Z]+;|&#\d+;|\s+", " "))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, host, domain and address suffix of every page; '' where there is none."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(
        F.coalesce("html", F.lit("")), r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1))
    return pages.select(
        "page_id", visible_text(F.col("html")).alias("text"), declared.alias("declared"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"))


def _text_scores(models: np.ndarray):
    """Log probability of each language given the text alone."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, models.shape[1]))
            grams = np.zeros(batch.num_rows)
            for first, end, data, offsets in blocks(batch.column("text")):
                for at, order in enumerate(ORDERS):
                    slots = gram_slots(data, order)
                    for language, model in enumerate(models[at]):
                        total, n = sums_by_text(model[slots], offsets, order)
                        scores[first:end, language] += total
                    grams[first:end] += n
            scores *= np.minimum(1, EFFECTIVE_GRAMS / np.maximum(grams, 1))[:, None]
            scores -= scores.max(axis=1, keepdims=True)
            scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
            ends = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
            yield batch.drop_columns(["text"]).append_column(
                "by_text", pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel())))

    return score


def _shares(pages: DataFrame, key: str, n: int) -> DataFrame:
    """Expected number of pages in each language for every value of ``key``."""
    return pages.groupBy(key).agg(F.array(*[F.sum(F.exp(F.col("by_text")[k])) for k in range(n)]).alias(f"by_{key}"))


def page_languages(pages: DataFrame, docs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """The most probable of ``languages`` for every page.

    ``docs`` (``lang``, ``text``) trains the text models and is read whole; rows
    in other languages are left out.  ``pages`` needs ``page_id``, ``url`` and
    ``html``; where one is NULL or says nothing, the other evidence decides.
    On ties the language named first wins.  Repeated rows count as pages of
    their own; an empty table gives an empty result.
    Returns ``page_id``, ``language``, ``probability``, ``text_language`` (by
    the text alone) and ``declared`` for every row.
    """
    n = len(languages)
    number = F.array_position(F.array(*map(F.lit, languages)), F.lower("lang")) - 1
    models = log_shares(class_counts(docs.select(F.when(number >= 0, number).alias("class"), "text"), n, ORDERS))
    found = stored(page_evidence(pages).mapInArrow(
        _text_scores(models), "page_id long, declared string, host string, domain string, suffix string, "
                              "by_text array<double>"), "page-language")

    whole = found.agg(*[F.coalesce(F.sum(F.exp(F.col("by_text")[k])), F.lit(0.0)).alias(f"n{k}") for k in range(n)])
    counts = np.array(whole.first(), dtype=float) + 1  # one number a language
    prior = [float(x) for x in counts / counts.sum()]

    joined = found
    for key in ("host", "domain", "declared", "suffix"):
        joined = joined.join(_shares(found, key, n), key)

    def others(key: str, k: int, wider: Column | float) -> Column:
        """Share of a language among the other pages of the group; a page is no evidence for itself."""
        seen, size = F.col(f"by_{key}"), F.aggregate(f"by_{key}", F.lit(0.0), lambda a, b: a + b)
        return (F.greatest(seen[k] - F.exp(F.col("by_text")[k]), F.lit(0.0)) + PRIOR * wider) / (
            F.greatest(size - 1, F.lit(0.0)) + PRIOR)

    def weight(k: int) -> Column:
        """Text, host (which leans on its domain, and that on all pages), and what declaration and suffix add."""
        host = others("host", k, others("domain", k, prior[k]))
        trust = [others(key, k, prior[k]) / prior[k] for key in ("declared", "suffix")]
        return reduce(mul, [F.exp(F.col("by_text")[k]) + 1e-12, host, *trust])

    weights = F.array(*map(weight, range(n)))
    names = F.array(*map(F.lit, languages))
    best = lambda c: names[(F.array_position(c, F.array_max(c)) - 1).cast("int")]
    summed = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    return joined.withColumn("weights", weights).select(
        "page_id", best(F.col("weights")).alias("language"), (F.array_max("weights") / summed).alias("probability"),
        best(F.col("by_text")).alias("text_language"), "declared")
