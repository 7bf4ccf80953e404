"""Feeds cut into files as they arrived, for tests of streams that stop and go on."""

import os

import pyarrow.parquet as pq

from eddy.sources import ID_COLUMN, table_path


def stage(base, name, folder, parts=4):
    """Cut the feed into ``parts`` files as it arrived, so copies may come in a later file."""
    table = pq.read_table(table_path(base, name))
    ids = table[ID_COLUMN[name]].to_pylist()
    seen, copies = set(), []
    for place, row_id in enumerate(ids):
        if row_id in seen:
            copies.append(place)
        seen.add(row_id)
    # each file begins with a copy of a row in an earlier one
    cuts = [0, *(min(copies, key=lambda c: abs(c - len(ids) * i // parts)) for i in range(1, parts)), len(ids)]
    paths = []
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        path = os.path.join(folder, f"part-{i:03d}")
        os.makedirs(path)
        pq.write_table(table.slice(start, end - start), os.path.join(path, "rows.parquet"))
        paths.append(path)
    return paths


def feed_dir(folder, paths, upto, name):
    """Make ``folder/name`` hold the first ``upto`` staged files (as a stream source)."""
    dest = os.path.join(folder, name)
    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(dest, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)
                    os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return dest
