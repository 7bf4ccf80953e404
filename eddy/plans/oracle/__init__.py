"""Reference SQL for DuckDB, one ``<query>.sql`` file per query it can state.

The SQL reads the feed tables as views named after them and restates each
job's rules independently of the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its DuckDB SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
