"""The corpus operators applied to whole tables: each takes ``(spark, base)``.

``base`` is the folder with the tables ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eddy.llm.centroids import cluster_digests
from eddy.llm.code_search import nearest_codes, sign_codes
from eddy.llm.decontamination import benchmark_matches
from eddy.llm.exact_copies import exact_duplicates
from eddy.llm.fill_middle import example_digests
from eddy.llm.near_duplicates import near_duplicates
from eddy.llm.page_language import page_languages
from eddy.llm.pieces import encode_documents
from eddy.llm.quality import resample
from eddy.llm.repeated_passages import repeated_passage_digests
from eddy.llm.sharding import shard_documents
from eddy.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest sign codes for every embedding whose id is divisible by 50."""
    codes = sign_codes(_table(spark, base, "embeddings"), dimensions=64)
    return nearest_codes(codes.where("vec_id % 50 = 0"), codes, k=10, words=4)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of near-duplicates at a similarity of 0.85."""
    return near_duplicates(_table(spark, base, "documents"), threshold=85)


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document after cutting out all repeated 200-byte strings."""
    return repeated_passage_digests(_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents dealt over 16 shards of equal row counts, copies together."""
    return shard_documents(_table(spark, base, "documents"), shards=16)


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their importance weights and whether they are drawn."""
    good = _table(spark, base, "labels").where("quality = 1")
    return resample(_table(spark, base, "documents"), good)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and the place."""
    return benchmark_matches(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(_table(spark, base, "documents"), _table(spark, base, "labels"))


def page_language_guesses(spark: SparkSession, base: str) -> DataFrame:
    """The language of every page, with text models trained on all documents."""
    return page_languages(
        _table(spark, base, "pages"), _table(spark, base, "documents"), languages=("de", "en", "es", "fr"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """All documents encoded with the 32k piece vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode_documents(_table(spark, base, "documents"), piece_model())


def fill_middle_examples(spark: SparkSession, base: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with checksums of examples and restored texts."""
    return example_digests(_table(spark, base, "documents"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters."""
    return cluster_digests(_table(spark, base, "embeddings"))


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the row that stays of those with the same text."""
    return exact_duplicates(_table(spark, base, "documents"))


def piece_model() -> str:
    """Path of the 32k piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
