"""Running a batch job to its outputs: result table, text lines, quarantine.

A job's result is written once as Parquet under a run folder, then text
renderings and rejected lines are written beside it from that table, so the
plan runs once and later readers start from the written table instead of the
whole lineage.  The run folder sits in the shared checkpoint location
(``spark.checkpoint.dir``) unless one is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eddy.streaming.runner import new_run_dir


def publish(
    spark: SparkSession,
    job: str,
    result: DataFrame,
    text: Callable[[DataFrame], DataFrame] | None = None,
    quarantine: DataFrame | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Write ``result`` (and optional text lines and quarantine); return the written table.

    The folders must not exist yet; nothing is overwritten.

    ``text`` maps the written table to a one-column DataFrame of strings,
    written as plain text files under ``text/``.  ``quarantine`` holds
    rejected (or set-aside) input rows.
    """
    folder = (run_dir or new_run_dir(spark, job)).rstrip("/")
    result.write.parquet(f"{folder}/result")
    written = spark.read.parquet(f"{folder}/result")
    if text is not None:
        lines = text(written)
        lines.select(lines.columns[0]).write.text(f"{folder}/text")
    if quarantine is not None:
        quarantine.write.parquet(f"{folder}/quarantine")
    return written
