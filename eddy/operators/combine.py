"""Combining two streams: a windowed equi-join and a union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    size: str = "30 seconds",
    time_col: str = "ts",
) -> DataFrame:
    """Inner join on ``key`` within the same epoch-aligned tumbling window.

    m left and n right rows of one key and window give m x n rows; rows in
    different windows never match, however close in time.  Output:
    ``window_start, window_end, key, left_value, right_value``.
    Both sides are shuffled on (key, window), so a hot key is spread over its
    windows rather than landing in one task.
    """
    def side(df: DataFrame, v: str) -> DataFrame:
        return df.where(F.col(time_col).isNotNull()).select(
            F.window(time_col, size).alias("w"), F.col(key), F.col(v)
        )

    return side(left, left_value).join(side(right, right_value), ["w", key], "inner").select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        key,
        left_value,
        right_value,
    )


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge streams of one schema, keeping every row; no order between inputs."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
