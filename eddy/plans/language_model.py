"""Guess the language of feed messages that carry none, from their text.

A multinomial naive Bayes model over hashed word counts is trained with
Spark ML on labelled messages (the label is the top-level string ``lang``,
trimmed and lower-cased).  Messages whose id is a multiple of five are held
out of training and scored with the rest, so the model's accuracy can be
read off the output.  Training is one distributed aggregation of term counts
per language; the model is a fixed-size table (hash buckets x languages).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import allow_duplicate_keys, is_object, parse_json, typed_member
from eddy.sources import read_table
from eddy.streaming.runner import new_run_dir

HASH_BUCKETS = 1 << 18


def labelled_messages(spark: SparkSession, base: str, holdout_modulus: int = 5) -> DataFrame:
    """Messages with string text: ``msg_id, text, given_lang, holdout``.

    ``given_lang`` is NULL when the message has no top-level ``lang``; messages
    whose ``lang`` is present but not a string are left out.
    """
    allow_duplicate_keys(spark)
    df = read_table(spark, base, "feed_messages").dropDuplicates(["msg_id"])
    v = parse_json("line")
    lang_member = F.try_variant_get(v, "$.lang", "variant")
    rows = df.select(
        "msg_id",
        F.coalesce(is_object(v), F.lit(False)).alias("obj"),
        typed_member(v, "$.text", "string", "string").alias("text"),
        lang_member.isNull().alias("no_lang"),
        F.lower(F.trim(typed_member(v, "$.lang", "string", "string"))).alias("given_lang"),
    )
    rows = rows.where(F.col("obj") & F.col("text").isNotNull() & (F.col("no_lang") | F.col("given_lang").isNotNull()))
    holdout = F.col("given_lang").isNotNull() & (F.col("msg_id") % holdout_modulus == 0)
    return rows.select("msg_id", "text", "given_lang", holdout.alias("holdout"))


def train_language_model(train: DataFrame) -> PipelineModel:
    """Fit tokenizer, hashed term counts and naive Bayes on ``text`` / ``given_lang``."""
    indexer = StringIndexer(inputCol="given_lang", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels),
    ])
    return pipeline.fit(train)


def unknown_language_guess(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Predicted language for held-out and unlabelled messages.

    The trained model is written to ``model_dir``, which must not exist yet
    (a fresh folder under the shared checkpoint location by default).
    """
    msgs = labelled_messages(spark, base)
    train = msgs.where(F.col("given_lang").isNotNull() & ~F.col("holdout"))
    model = train_language_model(train)
    model.write().save(model_dir or new_run_dir(spark, "unknown_language_guess") + "/model")
    scored = msgs.where(F.col("holdout") | F.col("given_lang").isNull())
    # Scoring skips the label indexer (stage 0): unlabelled rows have no label.
    stages = model.stages
    features = stages[2].transform(stages[1].transform(scored))
    predicted = stages[4].transform(stages[3].transform(features))
    return predicted.select("msg_id", "given_lang", "holdout", "predicted_lang")
