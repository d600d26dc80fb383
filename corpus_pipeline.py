"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a table that is written as
Parquet and read again as the next one's documents. All but the last return the
columns that the documents came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.encoding import default_tokenizer
from yearpanel.llm.mixing import mix_documents
from yearpanel.llm.near_duplicates import Likeness, near_duplicates
from yearpanel.llm.packing import Capacity, pack_documents
from yearpanel.llm.personal_data import fit_judge, redact
from yearpanel.llm.queries import TARGET, WORD_TOKENIZER, labelled_toxicity, mixture_levels
from yearpanel.llm.shared import keeping_columns, materialize
from yearpanel.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = fit_toxicity(labelled_toxicity(spark, docs, data_dir))
    return keeping_columns(docs, lambda d: score_toxicity(d, model).where("toxicity < 0.5"), "toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows without doc_id stay."""
    groups = near_duplicates(docs, Likeness(shingle_words=5, percent=80))
    extra = groups.where("not kept and doc_id is not null").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind; n_chars follows the new text."""
    found = redact(docs, fit_judge(spark))
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that tokens follow the target weights."""
    return keeping_columns(docs, lambda d: mix_documents(d, mixture_levels(), TARGET), "epoch")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences of 2,048."""
    return pack_documents(docs, default_tokenizer(WORD_TOKENIZER), end_id=0, capacity=Capacity(tokens=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
