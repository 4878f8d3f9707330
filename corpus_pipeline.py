"""From raw documents to training tokens, in stages that each write their whole result.

A stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.llm import bpe, language_id, mixing, near_duplicates, repeated_windows, rule_ensemble
from evmart.llm.queries import LEAST_QUALITY
from evmart.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the rule ensemble scores as of low quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    ensemble = rule_ensemble.train(docs, labels.where(~language_id.held_out("doc_id", 5, 0)))
    return rule_ensemble.score(docs, ensemble).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document may be left with an empty text."""
    kept = repeated_windows.remove_repeated_windows(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources and deals the mixture out in random order; none is lost."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds every document's token ids and the text that they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, over all of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
