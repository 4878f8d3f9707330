"""Each operator over its whole table, as a function of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.llm import (
    bpe,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    ranked_search,
    repeated_windows,
    risk_controlled_rules,
    rule_ensemble,
    tile_search,
    token_shards,
    top_k,
    vector_codes,
)
from evmart.operators.sizing import broadcast_if_small
from evmart.session import scratch_path, shared_root

LEAST_QUALITY = 0.3
"""Documents with a lower score count as of low quality."""


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a rule ensemble that never saw the labels of a fifth of them."""
    documents, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = language_id.held_out("doc_id", 5, 0)
    ensemble = rule_ensemble.train(documents, labels.where(~held_out))
    return rule_ensemble.score(documents.select("doc_id", "text"), ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from models that never saw a quarter of the documents."""
    documents = _read(spark, folder, "documents")
    held_out = language_id.held_out("doc_id", 4, 2)
    model = language_id.train(documents.where(~held_out))
    predicted = language_id.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether the rules keep it."""
    judged = risk_controlled_rules.judge(
        _read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "labels")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture in which small sources count for more, with their place in it."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "n_words", "mix_pass", "mix_order")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have, as counts and a checksum."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_windows.remove_repeated_windows(documents)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of what they decode to."""
    encoded = bpe.encode_documents(_read(spark, folder, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", top_k.quantise("embedding").alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards, and describes each document as read back from them."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_token_shards(_read(spark, folder, "documents"), path)
    return token_shards.document_checksums(spark, path)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code from codebooks trained on all vectors, with its error and that of its label."""
    shared_root(spark)
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codebooks = vector_codes.train_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, codebooks).drop("vector").checkpoint()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def neighbours_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return tile_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
