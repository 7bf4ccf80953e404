"""Exact duplicates against a plain grouping, and the filters that screen them."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from eddy.llm import exact_copies
from eddy.llm.exact_copies import exact_duplicates, screen, take_snapshot, text_digest
from eddy.llm.fuse_filter import build_filter, may_contain


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 200_000])
def test_filters_hold_their_keys_and_few_others(n):
    draw = np.random.default_rng(n)
    keys = draw.integers(0, 1 << 63, size=n, dtype=np.uint64)
    built = build_filter(np.concatenate([keys, keys[:5]]))
    assert may_contain(built, keys).all()
    assert may_contain(built, draw.integers(0, 1 << 63, size=100_000, dtype=np.uint64)).mean() < 0.006
    assert n < 1000 or len(built[2]) < 1.6 * n


#: Made up for the test: a large group, texts that differ in white space or case only, wide characters, a repeated row.
TEXTS = (["same"] * 300 + [None, "", "", " ", "same ", "Same", "é", "é", "x" * 100_000, "x" * 100_000]
         + [f"text {k % 150}" for k in range(400)])
ROWS = [(k * 7 % 1009, t) for k, t in enumerate(TEXTS)] + [(0, "same"), (None, "same"), (None, "lone")]


def grouped():
    ids = defaultdict(list)
    for i, t in ROWS:
        ids[t or ""].append(i)
    out = []
    for i, t in ROWS:
        own = ids[t or ""]
        keep = max((x for x in own if x is not None), default=None)
        out.append((i, keep, len(own), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, copies int").repartition(4)


@pytest.mark.parametrize("deliveries,bucket", [(1, 1 << 18), (3, 1 << 18), (4, 20)])
def test_duplicates_equal_a_plain_grouping(docs, monkeypatch, deliveries, bucket):
    monkeypatch.setattr(exact_copies, "BUCKET_TEXTS", bucket)
    assert sorted(map(tuple, exact_duplicates(docs, deliveries).collect()), key=str) == grouped()
    assert exact_duplicates(docs.limit(0), deliveries).count() == 0


def test_screening_keeps_known_texts(spark):
    def groups(first, end):
        rows = spark.createDataFrame([(k, f"text {k}") for k in range(first, end)], "doc_id long, text string")
        return rows.select(text_digest().alias("digest"), "doc_id")

    passed = {r.doc_id for r in screen(groups(500, 3000), take_snapshot(groups(0, 1000))).collect()}
    assert set(range(500, 1000)) <= passed and len(passed) < 550
