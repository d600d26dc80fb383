"""Token counts per document from a cache keyed by text and tokenizer digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.shared import materialize

CACHE = "content string, tokenizer string, n_tokens long"
#: A text is frequent if more than one document in so many has it; there are fewer such texts than this.
FREQUENT = 1_000


@lru_cache(maxsize=2)
def _model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=8)
def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: another vocabulary never meets its counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row per content digest."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    stored = spark.read.schema(CACHE).parquet(cache) if there else spark.createDataFrame([], CACHE)
    # Two runs may append the same text at the same time; their counts agree.
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model: str, cache: str) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to the doc_id of each row of ``docs``.

    ``model`` is a sentencepiece file; ``cache`` a folder of stored counts that
    any number of corpora may share. Content is normalised only where counts
    can't change: a null text is an empty one. Texts found in the cache aren't
    encoded; of equal new texts one document is, and its count is appended. Copies of
    frequent texts get their count where they are, so they never meet in one task. Rows that
    repeat a doc_id or lack one are counted like others. Extra columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(model)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    content = F.sha2("text", 256).alias("content")
    digests = materialize(texts.select("doc_id", content, F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    distinct = digests.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    distinct = materialize(distinct, "distinct-texts")
    # Of equal texts, the one with the smallest doc_id is encoded. Texts move by
    # doc_id, so thousands of copies don't meet in one task.
    misses = distinct.join(read_cache(spark, cache, version), "content", "left_anti").select(F.col("content").alias("_content"), "doc_id")
    chosen = texts.join(misses, texts["doc_id"].eqNullSafe(misses["doc_id"]), "inner").where(F.sha2("text", 256) == F.col("_content"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _model(model)
        for batch in batches:
            counts = [len(processor.encode(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    chosen.select("_content", "text").mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    counts = read_cache(spark, cache, version)
    frequent = distinct.where(F.col("n") * FREQUENT > digests.count()).select("content")
    few = F.broadcast(materialize(counts.join(frequent, "content"), "frequent-counts"))  # fewer than FREQUENT rows
    found = digests.join(few, "content").unionByName(digests.join(few, "content", "left_anti").join(counts, "content"))
    return found.select("doc_id", "n_bytes", "n_tokens")


def cache_location(root: str, name: str) -> str:
    """Folder of the counts kept for the corpus ``name`` under a shared root."""
    return os.path.join(root, "token-counts", hashlib.sha256(name.encode()).hexdigest()[:16])
