"""From raw documents to token ids: selection, deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before kept, and returns them with the columns of the documents table;
the last one returns their token ids.  Results are written to the shared checkpoint
folder between the stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm.decontamination import drop_contaminated
from eddy.llm.near_duplicates import drop_near_duplicates
from eddy.llm.pieces import encode_documents
from eddy.llm.quality import keep_selected
from eddy.llm.queries import piece_model
from eddy.llm.repeated_passages import drop_repeated_passages
from eddy.llm.stored import stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    return keep_selected(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, threshold=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated 200-byte passages out of the texts."""
    return drop_repeated_passages(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left as piece ids."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
