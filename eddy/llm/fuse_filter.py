"""Binary fuse filters: immutable sets of 64-bit keys with one byte a key and no false negatives.

Sizes follow Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor
Filters" (2022).  A key has one cell in each of three neighbouring segments; the
three cells combined give its fingerprint.  About 1 in 256 foreign keys passes.
"""

from __future__ import annotations

import math

import numpy as np

from eddy.llm.textblocks import mix


def _cells(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells and the fingerprint of every key."""
    spread = mix(keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    first = ((spread >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    places = mix(spread + np.uint64(1))
    inner = [(places >> np.uint64(20 * k)) & np.uint64(segment - 1) for k in range(3)]
    cells = np.stack([(first + np.uint64(k)) * np.uint64(segment) + inner[k] for k in range(3)])
    return cells.astype(np.int64), (spread & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A filter for up to some millions of keys: seed, segment length and cells."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return 0, 1, b""
    segment = 1 << min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(size / segment) - 2)
    for seed in range(1, 1000):
        cells, prints = _cells(keys, seed, segment, segments)
        order = _peel(cells, (segments + 2) * segment)
        if order is not None:
            table = np.zeros((segments + 2) * segment, dtype=np.uint8)
            for chosen, own in reversed(order):  # a key's own cell is empty until now
                a, b, c = cells[:, chosen]
                table[own] = prints[chosen] ^ table[a] ^ table[b] ^ table[c]
            return seed, segment, table.tobytes()
    raise RuntimeError("no seed separates the keys")


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take away keys that are alone in a cell until none is left; None if some stay.

    All such keys of a step are taken at once.  Returns the keys and their own
    cells, step by step.
    """
    n = cells.shape[1]
    count = np.bincount(cells.ravel(), minlength=size)
    total = np.bincount(cells.ravel(), weights=np.tile(np.arange(n), 3), minlength=size).astype(np.int64)
    order, left, alone = [], n, np.flatnonzero(count == 1)
    while len(alone):
        chosen, first = np.unique(total[alone], return_index=True)  # the sum of one key's number is that key
        order.append((chosen, alone[first]))
        touched = cells[:, chosen].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(chosen, 3))
        left -= len(chosen)
        alone = np.unique(touched[count[touched] == 1])
    return None if left else order


def may_contain(built: tuple[int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    seed, segment, cells = built
    if not cells:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(cells, dtype=np.uint8)
    (a, b, c), prints = _cells(keys.astype(np.uint64), seed, segment, len(table) // segment - 2)
    return (table[a] ^ table[b] ^ table[c]) == prints
