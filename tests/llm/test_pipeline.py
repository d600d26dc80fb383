"""The stages of the corpus pipeline on small made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from yearpanel.llm.shared import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, spans string, base_spans string, epoch string"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Documents and labels; "garbage" stands for an insult, and copies, addresses and numbers are made up."""
    rows = []
    for i in range(600):
        words = " ".join(f"w{(i * 37 + k * (i % 11 + 1)) % 5_000}" for k in range(40))
        text = f"you garbage {words}" if i % 4 == 0 else f"mail joe{i}@web.org about {words}" if i % 4 == 1 else words
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(1_000 + i, rows[2][1], "en", "s0", 1) for i in range(20)]
    rows += [(2_000, None, None, None, None), (2_001, "", "en", "s1", 0)]
    folder = str(tmp_path_factory.mktemp("made-up"))
    own = [(*r, "own toxicity", "own spans", "own base", "own epoch") for r in rows]
    spark.createDataFrame(own, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(r[0], 1, int("garbage" in (r[1] or ""))) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_take_effect_and_keep_columns(spark, made_up):
    docs = spark.read.parquet(os.path.join(made_up, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, made_up), name.replace(" ", "-"))
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        own = docs.select("toxicity", "spans", "base_spans", "epoch").distinct().collect()
        assert [tuple(r) for r in own] == [("own toxicity", "own spans", "own base", "own epoch")]

    clean = {i for i in range(600) if i % 4}
    assert set(kept["toxicity"]) == clean | {2_000, 2_001} | set(range(1_000, 1_020))
    assert set(kept["near duplicates"]) == clean | {2_000, 2_001}
    assert all(("<EMAIL>" in t) == (i % 4 == 1) for i, t in kept["personal data"].items() if t)
    assert not any("@" in (t or "") for t in kept["personal data"].values())
    assert set(kept["mixing"]) <= set(kept["personal data"])

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, made_up)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n <> end or n > 2048").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["mixing"])
