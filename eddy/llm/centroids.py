"""Exact centroid clustering of vectors with zone maps along a space-filling curve.

Vectors are put in the order of a Hilbert curve, cut into blocks of near
neighbours and stored once, each block with the smallest and largest value of
every component.  A round compares a block's box with all centroids first;
only centroids that some point of the box could prefer are then compared with
its vectors.  All arithmetic is on integers, so results depend neither on the
order of rows nor on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.stored import stored

BLOCK = 512  # vectors behind one box
LIMIT = 1 << 27  # components are cut off there, so that squared distances fit 64 bits
CURVE_AXES = 8  # components with the widest spread that the curve runs through
CURVE_BITS = 7
EXACT_FLOAT = 1 << 53


class Clusters(NamedTuple):
    """``members``: the id column, ``cluster``, ``distance``.
    ``centroids``: ``cluster, size, cluster_inertia, inertia, centroid``, one row a cluster."""

    members: DataFrame
    centroids: DataFrame


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _unpacked(column: pa.Array, dimensions: int) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_py(), dtype=np.int32).reshape(-1, dimensions) for cell in column]


def whole_vectors(vectors: DataFrame, vector: str, dimensions: int, scale: int) -> DataFrame:
    """Rows whose ``vector`` has ``dimensions`` finite components, as integers ``floor(scale * x)``."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    kept = vectors.where((F.size(vector) == dimensions) & finite)
    scaled = F.transform(x, lambda v: F.greatest(F.least(F.floor(F.greatest(F.least(
        v * scale, F.lit(2.0 * LIMIT)), F.lit(-2.0 * LIMIT))), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return kept.withColumn("whole", scaled)


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of cell numbers below ``2 ** bits``.

    Goes from the coarsest halving of space to the finest; each step turns
    the remaining digits so that the curve enters a cell where it left the last.
    """
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        high, low = one << np.uint64(level), (one << np.uint64(level)) - one
        for axis in x:
            set_here = (axis & high) != 0
            swapped = np.where(set_here, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(set_here, low, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], dtype=np.uint64)
    for level in range(bits - 1, 0, -1):
        high = one << np.uint64(level)
        flip ^= np.where((x[-1] & high) != 0, high - one, np.uint64(0))
    x ^= flip
    place = np.zeros(x.shape[1], dtype=np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << one) | ((axis >> np.uint64(level)) & one)
    return place.astype(np.int64)


def _spread(whole: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every component, from one row of sums a task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, dimensions))
        for batch in batches:
            x = _matrix(batch.column(0), dimensions).astype(float)
            total += np.stack([np.full(dimensions, len(x)), x.sum(axis=0), (x * x).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions)), *map(pa.array, total)], names=["axis", "n", "s", "q"])

    rows = whole.select("whole").mapInArrow(sums, "axis long, n double, s double, q double")
    table = rows.groupBy("axis").agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("axis").toArrow()
    if not table.num_rows:
        return np.zeros(dimensions), np.ones(dimensions)
    n, s, q = (table.column(k).to_numpy() for k in (1, 2, 3))
    n = np.maximum(n, 1)
    return s / n, np.sqrt(np.maximum(q / n - (s / n) ** 2, 0))


def _blocks(whole: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Store the vectors in blocks along the curve: ids, packed vectors and the corners of their box."""
    mean, spread = _spread(whole, dimensions)
    axes = np.argsort(-spread, kind="stable")[:CURVE_AXES]
    cells = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dimensions)
            steps = (x[:, axes] - mean[axes]) / np.maximum(spread[axes], 1e-9)  # 3 deviations each way
            cell = np.clip((steps / 6 + 0.5) * cells, 0, cells - 1).astype(np.int64)
            packed = [row.tobytes() for row in x.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve_position(cell, CURVE_BITS)), pa.array(packed, pa.binary())],
                names=["id", "place", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.int32).reshape(-1, dimensions)
            starts = range(0, len(x), BLOCK)
            parts = [x[k : k + BLOCK] for k in starts]
            ids = pa.ListArray.from_arrays(pa.array([*starts, len(x)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array([f(p).tobytes() for p in parts], pa.binary())
                        for f in (np.asarray, lambda p: p.min(axis=0), lambda p: p.max(axis=0)))],
                names=["ids", "vectors", "low", "high"])

    kind = whole.schema[key].dataType.simpleString()
    placed = whole.select(F.col(key).alias("id"), "whole").mapInArrow(place, f"id {kind}, place long, vector binary")
    # equal vectors share a place; the id spreads them over several ranges
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(ordered.select("id", "vector").mapInArrow(
        pack, f"ids array<{kind}>, vectors binary, low binary, high binary"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be nearest, or tie for it, for some point between ``low`` and ``high``.

    Against the centroid nearest to the middle of the box, a centroid is ruled
    out if it is farther away at every corner.  The difference of the two
    squared distances is linear in the point, so its smallest value over the
    box follows from one corner for each component.
    """
    middle = (low + high) / 2
    near = centroids[np.argmin(((centroids - middle) ** 2).sum(axis=1))]
    slope = 2 * (near - centroids)
    least = np.where(slope > 0, slope * low, slope * high).sum(axis=1) + (centroids**2).sum(axis=1) - (near**2).sum()
    return np.flatnonzero(least <= 0)


def _nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number wins ties."""
    # double sums of whole numbers are exact below 2 ** 53, and faster than integers
    size = max(-int(low.min()), int(high.max()), int(abs(centroids).max()), 1)
    kind = float if 4 * size * size * len(low) < EXACT_FLOAT else np.int64
    if kind is float:
        chosen = candidates(low.astype(kind), high.astype(kind), centroids.astype(kind))
        c, v = centroids[chosen].astype(kind), x.astype(kind)
        distance = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
    else:  # too large for bounds without overflow
        chosen = np.arange(len(centroids))
        distance = np.stack([((x.astype(kind) - one) ** 2).sum(axis=1) for one in centroids], axis=1)
    best = distance.argmin(axis=1)
    return chosen[best], distance[np.arange(len(x)), best].astype(np.int64)


def _round(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Size, inertia and component sums of every cluster that has members."""
    k, dimensions = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), dtype=np.int64)
        for batch in batches:
            for x, low, high in zip(*(_unpacked(batch.column(c), dimensions) for c in range(3))):
                cluster, distance = _nearest(x, low[0], high[0], centroids)
                for one in np.unique(cluster):
                    own = cluster == one
                    sums[one] += np.concatenate([[own.sum(), distance[own].sum()], x[own].sum(axis=0, dtype=np.int64)])
            cluster, part = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(part), pa.array(sums[cluster, part])], names=["cluster", "part", "value"])
            sums[:] = 0

    rows = packed.select("vectors", "low", "high").mapInArrow(total, "cluster long, part long, value long")
    found: dict[int, list[int]] = {}
    # at most one row for each component of a centroid; wide decimals hold the sums of any number of rows
    for cluster, part, value in rows.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(28,0)"))).collect():
        found.setdefault(cluster, [0] * (dimensions + 2))[part] = int(value)
    return {one: (sums[0], sums[1], sums[2:]) for one, sums in found.items()}


def centroid_clusters(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
                      clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> Clusters:
    """Cluster all vectors around ``clusters`` centroids, refined for ``rounds`` rounds.

    Vectors are compared as whole numbers ``floor(scale * x)``; components
    beyond 2 ** 27 count as that.  Rows with another number of components, or
    with NULL, NaN or infinite ones, are left out.  The first centroids are
    the vectors whose ids have the smallest seeded SHA-256 (fewer rows give
    fewer centroids; rows with the same id are ordered by their values).  A
    round assigns every vector to its nearest centroid, the smaller number on
    ties, and moves each centroid to the floor of its members' mean; one
    without members stays.  An empty table gives empty results.
    """
    whole = whole_vectors(vectors, vector, dimensions, scale).select(key, "whole")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(rank, "whole").limit(clusters).select("whole").toArrow().column(0)
    centroids = np.array(first.to_pylist(), dtype=np.int64).reshape(-1, dimensions)
    packed = _blocks(whole, key, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        for one, (size, _, sums) in _round(packed, centroids).items():
            centroids[one] = [s // size for s in sums]
    last = _round(packed, centroids) if len(centroids) else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, low, high in zip(batch.column(0), *(_unpacked(batch.column(c), dimensions) for c in range(1, 4))):
                cluster, distance = _nearest(x, low[0], high[0], centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[key, "cluster", "distance"])

    kind = whole.schema[key].dataType.simpleString()
    inertia = sum(value for _, value, _ in last.values())
    rows = [(k, *last.get(k, (0, 0))[:2], inertia, c) for k, c in enumerate(centroids.tolist())]
    return Clusters(
        packed.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"),
        vectors.sparkSession.createDataFrame(
            rows, "cluster int, size long, cluster_inertia long, inertia long, centroid array<long>"))


def cluster_digests(vectors: DataFrame) -> DataFrame:
    """Every vector's cluster and distance, with the inertia and a checksum of the centroid."""
    members, centroids = centroid_clusters(vectors)
    described = centroids.select(
        "cluster", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(described), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
