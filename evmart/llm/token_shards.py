"""Token files for training: documents' ids in id order, each shard one wavelet matrix.

Shards are rows of Parquet files, so Spark's writer commits them whole even when
tasks are repeated, and reads them from any storage it knows.  A shard names its
documents and their ends beside its bit-planes; token access, counting and the
lookup of occurrences need nothing else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmart.llm.wavelet import WaveletMatrix
from evmart.llm.word_ids import WordIds
from evmart.llm.words import chunks

END_ID = 2
PLAIN_WORDS = ["a", "the", "wavelet", "qzxj"]
SHARD = (
    "shard long, n_tokens long, doc_ids array<long>, ends array<long>, "
    "zeros array<long>, planes array<binary>, counts array<binary>"
)


@lru_cache(maxsize=1)
def _word_ids(description: str) -> WordIds:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core is all it has
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def merge(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word)]

    def encode_letters_apart(words: list[str]) -> list[list[int]]:
        """Lower-case ASCII letters need no preparation and go straight to the model."""
        plain = [word.isascii() and word.isalpha() and word.islower() for word in words]
        others = iter(encode([word for word, is_plain in zip(words, plain, strict=True) if not is_plain]))
        return [merge(word) if is_plain else next(others) for word, is_plain in zip(words, plain, strict=True)]

    # not so where a tokenizer marks the beginnings of words, for example
    needs_nothing = [merge(word) for word in PLAIN_WORDS] == encode(PLAIN_WORDS)
    return WordIds(encode_letters_apart if needs_nothing else encode)


def write_token_shards(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Writes every document's ids and the end id to new files under ``path``, in ascending ``doc_id`` order.

    The tokenizer must not join characters across white space; the default is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Null and empty
    texts hold the end id alone.  Rows with a null id come first; rows that share
    an id stand together.  A shard holds the documents of a few MB of text, and a
    longer document whole.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(shared.value)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch["text"]):
                ids, offsets = known.ids(batch["text"][part])
                ids = np.insert(ids, offsets[1:], end_id)
                matrix = WaveletMatrix.build(ids)
                row = {
                    "shard": number,
                    "n_tokens": len(ids),
                    "doc_ids": batch["doc_id"][part].to_pylist(),
                    "ends": offsets[1:] + np.arange(1, len(offsets)),
                    "zeros": matrix.zeros,
                    "planes": [x.tobytes() for x in matrix.planes],
                    "counts": [x.tobytes() for x in matrix.counts],
                }
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema=kind)

    lists = {"doc_ids": pa.int64(), "ends": pa.int64(), "zeros": pa.int64(), "planes": pa.binary(), "counts": pa.binary()}
    kind = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), *((k, pa.list_(v)) for k, v in lists.items())])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, SHARD).write.option("compression", "zstd").parquet(path)


def load_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    planes = [np.frombuffer(x, np.uint8) for x in row["planes"]]
    return WaveletMatrix(row["n_tokens"], row["zeros"], planes, [np.frombuffer(x, np.uint32) for x in row["counts"]])


def _shard_starts(shards: DataFrame) -> DataFrame:
    """Tokens before each shard: those of earlier writing tasks, and those of its own task's earlier shards.

    The one window without a key runs over a number for each writing task.
    """
    sizes = shards.select("shard", "n_tokens", F.shiftright("shard", 32).alias("task"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("of_task")).select(
        "task", F.coalesce(F.sum("of_task").over(earlier), F.lit(0)).alias("task_start")
    )
    own = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("task", "shard", F.coalesce(F.sum("n_tokens").over(own), F.lit(0)).alias("place"))
    return places.join(tasks, "task").select("shard", (F.col("task_start") + F.col("place")).alias("shard_start"))


def _each_matrix(shards: DataFrame, rows_of, schema: str) -> DataFrame:
    """Rows that ``rows_of(row, matrix)`` makes of each shard, as columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pydict(rows_of(row, load_matrix(row)))

    return shards.mapInArrow(read, schema)


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)

    def rows_of(row: dict, matrix: WaveletMatrix) -> dict:
        ids, ends = matrix.all().astype("<u4"), row["ends"]
        starts = [0, *ends[:-1]]
        return {
            "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "place": pa.array(starts, pa.int64()),
            "n_tokens": pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
        }

    found = _each_matrix(shards, rows_of, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(_shard_starts(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id`` and ``place`` in that document of every occurrence of an id, from the bit-planes alone."""

    def rows_of(row: dict, matrix: WaveletMatrix) -> dict:
        places = np.array([matrix.occurrence(token, k) for k in range(matrix.count(token))], np.int64)
        owner = np.searchsorted(row["ends"], places, "right")
        starts = np.array([0, *row["ends"][:-1]])
        return {
            "shard": pa.array([row["shard"]] * len(places), pa.int64()),
            "doc_id": pa.array([row["doc_ids"][i] for i in owner], pa.int64()),
            "place": pa.array(places - starts[owner], pa.int64()),
        }

    return _each_matrix(spark.read.parquet(path), rows_of, "shard long, doc_id long, place long").drop("shard")
