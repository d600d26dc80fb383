"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.chunk_reuse import decode_documents, encode_documents
from yearpanel.llm.encoding import default_tokenizer
from yearpanel.llm.fingerprints import as_text, likeness, with_fingerprint, with_next_text
from yearpanel.llm.infilling import infill, restored
from yearpanel.llm.language import fit_languages, identify_language
from yearpanel.llm.lexical_search import search_documents
from yearpanel.llm.mixing import Mix, mix_documents, word_count
from yearpanel.llm.near_duplicates import Likeness, near_duplicates
from yearpanel.llm.neighbours import nearest_neighbours
from yearpanel.llm.packing import Capacity, pack_documents
from yearpanel.llm.personal_data import KINDS, find_personal_data, fit_judge
from yearpanel.llm.shared import new_folder, shared_root
from yearpanel.llm.token_counts import cache_location, count_tokens
from yearpanel.llm.token_files import read_token_files, write_token_files
from yearpanel.llm.toxicity import fit_toxicity, score_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every document's place and checksum back."""
    manifest = write_token_files(
        _table(spark, data_dir, "documents"),
        new_folder(spark, "token-files"),
        default_tokenizer(WORD_TOKENIZER),
        end_id=2,
        id_width=2,
    )
    return read_token_files(spark, manifest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048 tokens."""
    docs = _table(spark, data_dir, "documents")
    return pack_documents(docs, default_tokenizer(WORD_TOKENIZER), end_id=0, capacity=Capacity(tokens=2048))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 4,096 tokens."""
    counts = count_tokens(
        _table(spark, data_dir, "documents"),
        default_tokenizer(PIECE_TOKENIZER),
        cache_location(shared_root(spark), data_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles are at least 80 percent alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), Likeness(shingle_words=4, percent=80))


def _remainder(parts: int):
    """Fold of a document: the checksum of its doc_id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts of ``docs`` with their labels, without the fold held out for testing."""
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    docs = _table(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(labelled_toxicity(spark, docs, data_dir)))
    score = F.col("toxicity")
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every document, with a quarter of the labels held out."""
    docs = _table(spark, data_dir, "documents")
    languages = fit_languages(docs.where(_remainder(4) != 2))
    found = identify_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the certain ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_judge(spark))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in KINDS], F.sha2(said("base_spans"), 256).alias("base_sha256"), said("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document.

    The copy ends in the beginning of the next document instead of its own last quarter.
    """
    docs = with_next_text(_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_chars = F.length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumns({"n_chars": n_chars.cast("long"), "edited": edited})
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        docs = with_fingerprint(docs, text, name)
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


#: Half of the tokens from long documents, half of those in English.
TARGET = Mix(weights={"length": {"long": 2.0, "medium": 1.5, "short": 0.5}, "lang": {"en": 3.0}})


def mixture_levels() -> dict[str, Column]:
    """Domain by length of text, language and source, the levels that weights are set on."""
    chars = F.coalesce(F.length("text"), F.lit(0))
    length = F.when(chars < 1_000, "short").when(chars < 10_000, "medium").otherwise("long")
    return {"length": length, "lang": F.col("lang"), "source": F.col("source")}


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, and in which epoch, so that tokens follow the target weights."""
    mixed = mix_documents(_table(spark, data_dir, "documents"), mixture_levels(), TARGET)
    length = mixture_levels()["length"].alias("length")
    return mixed.select("doc_id", "epoch", length, "lang", "source", word_count(F.col("text")).alias("n_tokens"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; both results as digests."""
    path = default_tokenizer(WORD_TOKENIZER)
    found = decode_documents(encode_documents(_table(spark, data_dir, "documents"), path), path)
    return found.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most relevant to each benchmark item."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut and reorder every document for infilling, and put the text together again; texts as digests."""
    made = infill(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
