"""Centroid clustering against a restatement that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from eddy.llm.centroids import candidates, centroid_clusters, cluster_digests, curve_position


def brute_force(rows, clusters=16, rounds=3, dimensions=64):
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted(
        (i, k, d, sum(e for e, c in found if c == k), total,
         hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for (i, _), (d, k) in zip(kept, found))


def table(spark, rows):
    rows = [(i, None if v is None else list(map(lambda x: None if x is None else float(x), v)), 1) for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(5)


def grouped_rows():
    """Made-up vectors around a few centres, with many equal ones and ties."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 64))
    rows = [(k, (centres[k % 12] + draw.normal(size=64) * 0.2).astype(np.float32).tolist()) for k in range(700)]
    rows += [(1000 + k, rows[5][1]) for k in range(600)] + [(2000 + k, [float(k % 2)] * 64) for k in range(9)]
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    return rows + [(3000 + k, v) for k, v in enumerate(bad)] + [(7, rows[7][1])]


def test_clusters_equal_brute_force(spark):
    rows = grouped_rows()
    got = sorted(map(tuple, cluster_digests(table(spark, rows)).collect()))
    assert got == brute_force(rows)


def test_few_and_no_rows(spark):
    rows = grouped_rows()[:5]
    assert sorted(map(tuple, cluster_digests(table(spark, rows)).collect())) == brute_force(rows)
    assert cluster_digests(table(spark, rows).limit(0)).count() == 0


def test_large_components_stay_exact(spark):
    draw = random.Random(1)
    rows = [(k, [draw.randint(-(1 << 20), 1 << 20) for _ in range(64)]) for k in range(60)]
    assert sorted(map(tuple, cluster_digests(table(spark, rows)).collect())) == brute_force(rows)
    far = table(spark, [(1, [1e30] * 64), (2, [-1e30] * 64)])
    assert [r.distance for r in centroid_clusters(far).members.collect()] == [0, 0]


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_steps_to_neighbours(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    place = curve_position(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_centroids_but_never_the_nearest():
    draw = np.random.default_rng(5)
    centroids, ruled_out = draw.integers(-50, 50, size=(16, 4)).astype(float), 0
    for _ in range(200):
        low = draw.integers(-50, 45, size=4).astype(float)
        high = low + draw.integers(0, 12, size=4)
        chosen = set(candidates(low, high, centroids).tolist())
        points = draw.integers(low, high + 1, size=(50, 4))
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(np.nonzero(distance == distance.min(axis=1, keepdims=True))[1].tolist()) <= chosen
        ruled_out += 16 - len(chosen)
    assert ruled_out > 1600
