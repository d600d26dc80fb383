"""Encoding with shared chunks, lexical search and infilling against plain versions, on rows that the tests make up."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearpanel.llm.chunk_reuse import ChunkEncoder, decode_documents, encode_documents
from yearpanel.llm.encoding import default_tokenizer, text_encoder
from yearpanel.llm.infilling import ArrayContainer, BitmapContainer, BoundarySet, Infilling, RunContainer, infill, restored
from yearpanel.llm.lexical_search import BestFound, MaximaTree, search_documents, search_trees

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


def word_texts(seed: int, number: int, words: int) -> list[str]:
    """Made-up texts that share passages."""
    draw = np.random.default_rng(seed)
    letters = list("abcdeéñß")
    vocabulary = ["".join(draw.choice(letters, draw.integers(1, 9))) + str(draw.choice(["", "", ".", "!", "'s", "9"])) for _ in range(300)]
    passage = " ".join(draw.choice(vocabulary, 900))
    return [" ".join(draw.choice(vocabulary, draw.integers(1, words))) + "\n" + passage * (i % 3 == 0) for i in range(number)]


def odd_documents(spark):
    """Made-up rows: missing, empty, blank, repeated and very long texts, and a missing id."""
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "a b"), (5, "word " * 30_000), (None, "a b"), (7, "é" * 50_000), (8, "\n" * 70_000)]
    return spark.createDataFrame(rows, DOCS).withColumns({name: F.lit("x") for name in ("ids", "anchor", "n", "score", "output")})


def library_ids(tokenizer, text):
    return np.asarray(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_ids_of_whole_texts(file):
    path = default_tokenizer(file)
    tokenizer, encoder = Tokenizer.from_file(path), ChunkEncoder(path)
    texts = word_texts(1, 60, 2_500) + ["TARİHİ. क़. " * 900, "x  y   z " * 900, "<|endoftext|> a " * 500, "word\x1cword " * 500]
    assert [encoder.encode(t) for t in texts] == [library_ids(tokenizer, t) for t in texts]


def test_letters_before_a_mark_are_encoded_as_in_the_whole_text():
    encoder = text_encoder(default_tokenizer("word_bpe_49k.json"))
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and not "一" < c < "鿿" and not "가" < c < "힣"]
    assert [c for c in letters if encoder.encode(f"{c}.") != encoder.encode_whole(f"{c}.")] == []


def test_encoding_and_decoding_rows(spark):
    path = default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_documents(spark).unionByName(spark.createDataFrame(list(enumerate(word_texts(2, 40, 900), 100)), DOCS), allowMissingColumns=True)
    wanted = [(r.doc_id, library_ids(tokenizer, r.text)) for r in docs.collect()]
    found = decode_documents(encode_documents(docs, path), path).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter(wanted)
    for row in found:
        assert row.decoded == tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def plain_search(docs, items, k):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: Counter(t.translate(lower) for t in term.findall(text or ""))
    counts = [(doc_id, c) for doc_id, text in docs if doc_id is not None and (c := terms(text))]
    number, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 25 + (25 * c.total() * number) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t, n in terms(text).items()
            )
            scores += [(-score, doc_id)] * (score > 0)
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_search_finds_what_scoring_every_document_finds(spark):
    texts = word_texts(3, 400, 60)
    docs = list(enumerate(texts)) + [(1_000, texts[5]), (1_001, texts[5]), (1_002, None), (1_003, "..."), (None, texts[5])]
    items = [(i, t) for i, t in enumerate(word_texts(4, 30, 12) + texts[:9])] + [(90, None), (91, "nowhere"), (92, "É ß É")]
    frames = spark.createDataFrame(docs, DOCS).withColumn("score", F.lit("x")), spark.createDataFrame(items, "item_id long, text string")
    found = search_documents(*frames, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 7))
    assert search_documents(frames[0].limit(0), frames[1]).count() == search_documents(frames[0], frames[1].limit(0)).count() == 0


def test_unlike_nodes_are_left_out_of_the_search():
    draw = np.random.default_rng(5)
    rows = np.zeros((512, 64))
    for i in range(512):  # four groups of documents that share no terms
        rows[i, 16 * (i % 4) + draw.integers(0, 16, 6)] = draw.integers(1, 9, 6)
    items, documents = MaximaTree(rows[:64], 4), MaximaTree(rows, 8)
    found = BestFound(np.zeros(64, np.int64), 3)
    assert search_trees(items, documents, documents.order, found) < 16 * 64 / 2
    for place, item in enumerate(items.order):
        scores = (rows @ rows[item]).astype(int)
        assert list(found.docs[place]) == list(np.lexsort((np.arange(512), -scores))[:3])


def test_each_kind_of_container_selects_its_positions():
    draw = np.random.default_rng(6)
    few = np.unique(draw.integers(0, 65_536, 50))
    many = np.unique(draw.integers(0, 65_536, 30_000)) + 65_536
    run = np.arange(5 * 65_536 - 10, 6 * 65_536)
    positions = np.concatenate([few, many, run])
    boundaries = BoundarySet(positions)
    assert [type(c) for c in boundaries.containers] == [ArrayContainer, BitmapContainer, RunContainer, RunContainer]
    assert [boundaries.select(i) for i in range(len(positions))] == positions.tolist()


def plain_infill(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by splitting the text into lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_match_plain_cuts_and_can_be_restored(spark):
    draw = np.random.default_rng(7)
    made = ["".join(draw.choice(["\n", "\r\n", "a", "é😀", "<P", "<", "<S>" * (i % 9 == 0)], draw.integers(1, 40))) for i in range(200)]
    docs = odd_documents(spark).unionByName(spark.createDataFrame(list(enumerate(made, 100)), DOCS), allowMissingColumns=True)
    found = infill(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, r.back) for r in found) == texts
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row[1:6]) == plain_infill(row.doc_id, row.back)
    assert {r.form for r in infill(docs, Infilling(percent=0)).collect()} == {"plain"}
    assert infill(docs.limit(0)).count() == 0
