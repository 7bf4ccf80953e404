"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

Codes are cut into segments, and every segment is an index of its own.  Segments
are about as wide as the number of codes has bits, so one value is held by few
codes, however many there are.
A query looks up all segment values at distance 0, then 1, 2 and so on from
its own.  After radius r in each of m segments, every code within a Hamming
distance of m * (r + 1) - 1 has been met, since a code farther away in every
segment is farther away in total.  A query is done once its k-th neighbour is
that near; until then its radius grows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.stored import stored

WORD_BITS = 16  # codes are stored as arrays of such numbers
WIDEST = 32


def sign_codes(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Binary codes of embeddings: one bit a dimension, set where the value is positive.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Missing values, and all
    values of a NULL embedding, give unset bits.  Returns ``vec_id`` and
    ``code``, an array of 16-bit numbers.
    """
    def word(first: int) -> Column:
        bits = [F.when(F.try_element_at("embedding", F.lit(first + k + 1)) > 0, 1 << k).otherwise(0)
                for k in range(min(WORD_BITS, dimensions - first))]
        return reduce(add, bits)

    return vectors.select("vec_id", F.array(
        *[word(first) for first in range(0, dimensions, WORD_BITS)]).alias("code"))


def _segments(bits: int, width: int) -> Column:
    """Cut ``code`` into numbers of ``width`` bits; the last one may have fewer."""
    def segment(first: int) -> Column:
        end, parts = min(first + width, bits), []
        for word in range(first // WORD_BITS, (end - 1) // WORD_BITS + 1):
            low, high = max(first, word * WORD_BITS), min(end, (word + 1) * WORD_BITS)
            own = F.shiftright(F.col("code")[word].cast("long"), low - word * WORD_BITS).bitwiseAND((1 << (high - low)) - 1)
            parts.append(F.shiftleft(own, low - first))
        return reduce(add, parts)

    return F.array(*[segment(first) for first in range(0, bits, width)])


def _probes(codes: DataFrame, bits: int, width: int, radius: int) -> DataFrame:
    """All segment values at the distance ``radius`` from those of each code: ``own, part, value``."""
    probes = codes.select(F.col("code").alias("own"), F.posexplode(_segments(bits, width)).alias("part", "value"), F.lit(0).alias("next"))
    for _ in range(radius):  # bits are turned over from the lowest up, so every set of them comes once
        turned = probes.where(F.col("next") < width).withColumn("bit", F.explode(F.sequence("next", F.lit(width - 1))))
        probes = turned.select("own", "part", F.expr("value ^ shiftleft(1L, bit)").alias("value"), (F.col("bit") + 1).alias("next"))
    return probes.drop("next")


def _least_ids(codes: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest ids of every code; equal codes can give no more to one result."""
    rank = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    least = codes.withColumn("rank", rank).where(F.col("rank") <= k)
    return least.groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int, words: int) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, ties by id.

    Both tables have ``vec_id`` (not NULL) and ``code`` (arrays of ``words``
    16-bit numbers).  A query is not its own neighbour.  Returns ``query_id``,
    ``rank`` from 1, ``neighbour_id`` and ``distance``; fewer than ``k`` rows
    for a query only if there are fewer other ids.  Repeated rows count once.
    """
    index = stored(_least_ids(codes.select("vec_id", "code").distinct(), k + 1), "code-search")
    different, total = index.agg(F.count("*"), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    bits = words * WORD_BITS
    segments = max(round(bits / max(different.bit_length(), 1)), -(-bits // WIDEST))
    width = -(-bits // min(segments, bits))
    segments = -(-bits // width)
    keyed = stored(index.select("code", F.posexplode(_segments(bits, width)).alias("part", "value")), "code-search")
    asked = queries.select("vec_id", "code").distinct()
    waiting = stored(asked.select("code").distinct(), "code-search")
    apart = reduce(add, [F.bit_count(F.col("own")[j].bitwiseXOR(F.col("code")[j])) for j in range(words)])

    found, met = [], None
    for radius in range(width + 1):
        if waiting.isEmpty():
            break
        # probes are made from few rows, so their number is easily taken for small enough to broadcast
        new = _probes(waiting, bits, width, radius).hint("merge").join(keyed, ["part", "value"]).select("own", "code").distinct()
        new = new.select("own", "code", apart.alias("distance"))
        met = new if met is None else met.join(waiting.toDF("own"), "own", "left_semi").union(new)
        met = stored(met.distinct(), "code-search")
        ids = met.join(index, "code").select("own", "distance", F.size("ids").alias("n"))
        covered = segments * (radius + 1) - 1
        counts = ids.where(F.col("distance") <= covered).groupBy("own").agg(F.sum("n").alias("n"))
        done = counts.where(F.col("n") >= min(k + 1, total)).select("own")
        found.append(met.join(done, "own", "left_semi").where(F.col("distance") <= covered))
        waiting = stored(waiting.join(done.toDF("code"), "code", "left_anti"), "code-search")
    if not found:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"),
                            F.col("vec_id").alias("neighbour_id"), F.lit(0).alias("distance")).limit(0)

    near = reduce(DataFrame.union, found)
    ids = near.join(index, "code").select("own", "distance", F.explode("ids").alias("neighbour_id"))
    best = Window.partitionBy("own").orderBy("distance", "neighbour_id")
    ids = ids.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rows = asked.toDF("query_id", "own").join(ids, "own").where("query_id <> neighbour_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")
