"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``.  Every round hangs each node's larger
    neighbours on its smallest neighbour, then each node's smaller neighbours
    on the smallest of them, until all edges point at the smallest node of
    their component; a chain of n nodes needs about log n rounds.  Both steps
    aggregate a minimum per node, which combines before the shuffle, so a node
    with very many edges is no hot spot.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "components")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
        hung = larger.join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        hung = hung.where("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(moved.select("e.*").where("a <> b").distinct(), "components")
        last, state = state, _fingerprint(edges)
        if state == last:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
