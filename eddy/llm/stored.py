"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative operators and tables that several later steps read are written
once as Parquet under ``spark.checkpoint.dir`` and read back, so a lost
executor costs a re-read and not a recomputation, and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eddy.streaming.runner import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
