"""Corpus operators on small rows that the tests make up, against plain versions of the same rules."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearpanel.llm import near_duplicates as near_texts
from yearpanel.llm.encoding import default_tokenizer
from yearpanel.llm.fingerprints import as_text, likeness, with_fingerprint, with_next_text
from yearpanel.llm.language import fit_languages, identify_language
from yearpanel.llm.mixing import Mix, leaf_budgets, mix_documents
from yearpanel.llm.near_duplicates import Likeness, near_duplicates
from yearpanel.llm.neighbours import nearest_neighbours
from yearpanel.llm.packing import Capacity, best_fit, pack_documents
from yearpanel.llm.personal_data import find_personal_data, fit_judge, redact
from yearpanel.llm.shared import sampled
from yearpanel.llm.token_counts import count_tokens
from yearpanel.llm.token_files import EliasFano, read_token_files, write_token_files
from yearpanel.llm.toxicity import SpellingTrie, fit_toxicity, score_toxicity

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


def odd_documents(spark):
    """Made-up rows: missing, empty, blank, repeated and long texts, and a missing id."""
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "a b"), (5, "word " * 30_000), (None, "a b"), (7, "é" * 50_000)]
    return spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit(1), "spans": F.lit("x"), "epoch": F.lit(0)})


def empty_documents(spark):
    return spark.createDataFrame([], DOCS)


def test_boundaries_are_read_back_from_few_bits():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 3_000))
    coded = EliasFano.encode(values)
    assert len(coded) < 3_000 * 2
    assert list(EliasFano(coded).values()) == list(values)
    assert [EliasFano(coded).select(i) for i in (0, 1, 999, 2_999)] == [values[i] for i in (0, 1, 999, 2_999)]


def test_token_files_round_trip(spark, tmp_path):
    path = default_tokenizer("word_bpe_49k.json")
    manifest = write_token_files(odd_documents(spark), str(tmp_path), path, end_id=2)
    found = {r.doc_id: r for r in read_token_files(spark, manifest).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 7}
    assert found[1].n_tokens == 1 and found[1].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())
    assert read_token_files(spark, write_token_files(empty_documents(spark), str(tmp_path), path, end_id=2)).count() == 0


def test_packing_respects_every_capacity(spark):
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    capacity = Capacity(tokens=64, documents=4, attention=1_500)
    lengths = np.minimum(lengths, 38)
    sequence, offset = best_fit(lengths, capacity)
    for s in set(sequence):
        mine = lengths[sequence == s]
        assert mine.sum() <= 64 and len(mine) <= 4 and (mine**2).sum() <= 1_500
        assert sorted(offset[sequence == s]) == sorted(np.cumsum([0, *mine[np.argsort(offset[sequence == s])]])[:-1])
    packed = pack_documents(odd_documents(spark), default_tokenizer("word_bpe_49k.json"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.where("doc_id = 4").count() == 2
    assert pack_documents(empty_documents(spark), default_tokenizer("word_bpe_49k.json")).count() == 0


def test_token_counts_come_from_the_cache(spark, tmp_path):
    model = default_tokenizer("piece_bpe_32k.model")
    cache = str(tmp_path / "counts")
    first = sorted(map(str, count_tokens(odd_documents(spark), model, cache).collect()))
    stored = spark.read.parquet(cache).count()
    assert spark.read.parquet(cache).select("content").distinct().count() == 5
    assert sorted(map(str, count_tokens(odd_documents(spark), model, cache).collect())) == first
    assert len(first) == 8 and spark.read.parquet(cache).count() == stored


def test_copies_are_counted_like_single_texts(spark, tmp_path):
    import sentencepiece

    model = default_tokenizer("piece_bpe_32k.model")
    count = sentencepiece.SentencePieceProcessor(model_file=model).encode
    texts = [f"text number {i} of many" if i % 3 else "the same text again" for i in range(3_000)] + [None, "", "", "é ü"]
    docs = spark.createDataFrame([*enumerate(texts)], DOCS)
    for _ in range(2):  # the second time from the cache
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model, str(tmp_path / "cache")).collect()}
        assert found == {i: (len((t or "").encode()), len(count(t or ""))) for i, t in enumerate(texts)}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [list(rng.choice(WORDS, 120)) for _ in range(6)]
    texts = []
    for i in range(60):
        words = list(base[i % 6])
        for at in rng.integers(0, 120, i % 7):
            words[at] = "changed"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    root = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), Likeness()).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == root
    odd = near_duplicates(odd_documents(spark))
    assert odd.count() == 8 and odd.where("n_shingles = 0 and doc_id <> component_id").count() == 0
    assert near_duplicates(empty_documents(spark)).count() == 0


def test_linked_sets_meet_in_their_rarest_shingles():
    """Sets of any sizes with any likeness: none that is linked may be missed."""
    rng = np.random.default_rng(8)
    missed = met = 0
    for _ in range(2_000):
        n, m = rng.integers(1, 60, 2)
        common = max(0, min(n, m) - rng.integers(0, 8))
        pool = rng.permutation(200).astype(np.uint32)  # the smaller a number, the rarer
        a, b = np.sort(np.r_[pool[:common], pool[60 : 60 + n - common]]), np.sort(np.r_[pool[:common], pool[130 : 130 + m - common]])
        held = near_texts._RareShingles([b[: near_texts._few(m, 80, False)]], np.array([m]), 80)
        found = held.partners(a[: near_texts._few(n, 80, False)], n)[0]
        linked = 100 * common >= 80 * (n + m - common)
        missed += linked and not found
        met += linked
    assert met > 50 and missed == 0


def test_texts_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    """Made-up letters with 600 words in common and 93 of their own stay just below 80 percent."""
    compared, confirmed = [], near_texts._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_texts, "_confirmed", counted)
    template = " ".join(f"t{i}" for i in range(600))
    texts = [f"{template} " + " ".join(f"own{d}x{i}" for i in range(93)) for d in range(300)]
    texts.append(texts[7] + " and more")
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS))
    assert [r.doc_id for r in found.where("not kept").collect()] == [300]
    assert sum(compared) < 300 * 42


def test_samples_of_huge_tables_have_their_size(spark):
    """A table's size is only a number here: of 100,000 ids, as many are taken as of that share of any table."""
    ids = spark.range(100_000).withColumnRenamed("id", "doc_id")
    assert ids.where(sampled("doc_id", 500, 400)).count() == 100_000
    assert 800 < ids.where(sampled("doc_id", 10**9, 10**11)).count() < 1_200
    low = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    least = ids.agg(F.min(low)).first()[0]
    assert ids.where(sampled("doc_id", least + 1, 2**53)).count() == 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 2_000)] + 0.3 * rng.normal(size=(2_000, 16))
    vectors[1_500:] = vectors[0]  # a quarter of the rows are copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(3_000, None), (3_050, [0.0] * 16), (3_100, [float("nan")] * 16), (3_150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2_000, 50):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        true = np.lexsort((np.arange(2_000), -score))[:5]
        hits += len(set(true) & set(found.vec_id[found.query_id == q]))
    assert hits / 200 >= 0.9 and set(found.query_id) == set(range(0, 2_000, 50))
    assert list(found.vec_id[found.query_id == 0]) == [1_500, 1_501, 1_502, 1_503, 1_504]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def judge(spark):
    return fit_judge(spark)


def test_personal_data_plain_and_disguised(spark, judge):
    # Made-up addresses and numbers.
    texts = [
        (1, "write é a.b@mail.org. or 10.0.0.255, not 10.0.0.256"),
        (2, "card 4111 1111 1111 1111 and +49 (30) 555-0101"),
        (3, "mail joe (at) web (dot) org or phone (030) 555-0199"),
        (4, "on 2021-03-04 version 1.2.3 order 20210304"),
        (5, None),
        (6, "x" * 200_000 + "@" + "a." * 20_000),
    ]
    docs = spark.createDataFrame(texts, DOCS).withColumn("spans", F.lit("kept out"))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs, judge).select("doc_id", "spans").collect()}
    assert found[1] == [("email", 8, 20), ("ip", 25, 35)]
    assert found[2] == [("card", 5, 24), ("phone", 29, 46)]
    assert [s[0] for s in found[3]] == ["email", "phone"]
    assert found[4] == found[5] == []
    clean = {r.doc_id: r.text for r in redact(docs, judge).collect()}
    assert clean[2] == "card <CARD> and <PHONE>" and clean[5] is None and clean[4] == texts[3][1]
    assert redact(docs.limit(0), judge).count() == 0


def test_fingerprints_follow_the_text(spark):
    words = list(np.random.default_rng(5).choice(WORDS, 300))
    texts = [(1, " ".join(words)), (2, " ".join([*words[:225], *words[:75]])), (3, None), (4, "one two"), (5, " ".join(words))]
    docs = with_fingerprint(spark.createDataFrame(texts, DOCS), "text", "own")
    prints = docs.select(F.collect_list("own").alias("f")).first().f
    assert prints[0] == prints[4] != prints[1] and prints[2] == [] and len(prints[3]) == 1
    pair = spark.createDataFrame([(prints[0], prints[1], prints[3])], "a array<long>, b array<long>, c array<long>")
    near, far = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert 0.55 < near < 0.95 and far == 0
    ids = spark.createDataFrame([(i * 10**12, str(i)) for i in range(50)], DOCS)
    assert {int(r.text): int(r.next_text) for r in with_next_text(ids).collect()} == {i: (i + 1) % 50 for i in range(50)}
    assert with_next_text(odd_documents(spark)).count() == 8 and with_next_text(empty_documents(spark)).count() == 0


def test_long_texts_keep_every_anchor_in_its_place(spark):
    words = [f"w{i}" for i in range(6_000)]
    other = [f"v{i}" for i in range(6_000)]
    texts = [(1, " ".join(words)), (2, " ".join([*other, *words[:40]])), (3, " ".join(words[:40]))]
    docs = with_fingerprint(spark.createDataFrame(texts, DOCS), "text", "own")
    prints = {r.doc_id: r.own for r in docs.collect()}
    assert len(prints[1]) == 6_000 - 4 and prints[1][:36] == prints[2][6_000:] == prints[3]
    sets = {k: {h for h in v if h is not None} for k, v in prints.items()}
    assert len(sets[1]) > 2_500
    pair = docs.where("doc_id = 1").select(F.col("own").alias("a")).crossJoin(docs.where("doc_id = 2").select(F.col("own").alias("b")))
    found = pair.select(likeness(F.col("a"), F.col("b")), as_text(F.col("a"))).first()
    assert found[0] == len(sets[1] & sets[2]) / len(sets[1] | sets[2]) > 0
    assert found[1] == "".join("-" if h is None else f"{h:08x}" for h in prints[1])


def test_short_texts_differ_from_each_other_and_from_none(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(WORDS, 5 + i % 3, replace=False)) for i in range(60)]
    docs = with_fingerprint(spark.createDataFrame([*enumerate(texts), (60, "")], DOCS), "text", "own")
    prints = [tuple(r.own) for r in docs.orderBy("doc_id").collect()]
    assert all(any(h is not None for h in p) for p in prints[:60]) and prints[60] == ()
    assert len(set(prints)) == 61


def test_edits_change_no_words_elsewhere(spark):
    """Short words beside ever longer ones, Chinese text and data without blanks: one more word changes little."""
    rng = np.random.default_rng(8)
    plain = " ".join(rng.choice(WORDS, 300))
    han = "".join(map(chr, rng.integers(0x4E00, 0x9000, 400)))
    data = "".join(rng.choice(list("abcdefgh01234567"), 9_000))  # made-up encoded data
    texts = [plain, han, data, f"{plain} {han}", f"{plain} {data[:6_000]}", f"{han} {data}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumns({"longer": F.concat("text", F.lit(" one two three")), "joined": F.concat(F.lit("x" * 90 + " "), "text")})
    for name in ("text", "longer", "joined"):
        docs = with_fingerprint(docs, name, f"{name}_print")
    own = F.col("text_print")
    near = docs.select(likeness(own, F.col("longer_print")).alias("a"), likeness(own, F.col("joined_print")).alias("b")).collect()
    assert len(near) == len(texts) and min(min(r) for r in near) > 0.95


def test_anchors_depend_on_each_of_their_words(spark):
    rng = np.random.default_rng(7)
    runs = [list(rng.choice(WORDS, 5, replace=False)) for _ in range(40)]
    texts = [" ".join([*r[:k], "other", *r[k + 1 :]]) if k < 5 else " ".join(r) for r in runs for k in range(6)]
    docs = with_fingerprint(spark.createDataFrame([*enumerate(texts)], DOCS), "text", "own")
    assert docs.select("own").distinct().count() == len(texts)


def test_one_far_off_id_leaves_the_next_texts_to_many_tasks(spark):
    n, far = 20_000, 10**12
    ids = spark.range(n).union(spark.range(far, far + 1))
    docs = ids.select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are put together
    try:
        rows = with_next_text(docs).select("doc_id", "next_text", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.doc_id: int(r.next_text) for r in rows} == {i: i + 1 for i in range(n - 1)} | {n - 1: far, far: 0}
    assert max(Counter(r.task for r in rows).values()) < n * 0.75


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["a", "x"], 10, 1), (["a", "y"], 1_000, 1), (["b", "x"], 1_000, 1)], "path array<string>, tokens long, docs long")
    found = leaf_budgets(leaves, ["one", "two"], Mix(budget=400, epochs=2))
    assert {tuple(r.path): r.budget for r in found.collect()} == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}


def test_mixture_meets_its_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9 + 1), "big" if i % 10 else "small") for i in range(4_000)], DOCS + ", source string")
    mixed = mix_documents(docs, {"source": F.col("source")}, Mix(weights={"source": {"small": 0.25, "big": 0.75}}))
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert abs(tokens["small"] / sum(tokens.values()) - 0.25) < 0.01
    uses = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("epoch").alias("last"))
    assert uses.where("n <> last or n > 4").count() == 0
    odd = odd_documents(spark)
    assert set(mix_documents(odd, {"n": F.col("n")}).columns) == set(odd.columns)
    assert mix_documents(empty_documents(spark), {"text": F.col("text")}).count() == 0


def test_languages_and_toxicity_learn_from_labels(spark):
    languages = {"xx": "lorem ipsum dolor sit amet", "yy": "quick brown foxes jump high"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(t.split() * 5)), k) for i in range(200) for k, t in languages.items()]
    labelled = spark.createDataFrame(rows, DOCS + ", lang string")
    found = identify_language(labelled, fit_languages(labelled))
    assert found.where("lang = lang_pred").count() == 400
    assert {r.lang_pred for r in identify_language(spark.createDataFrame([(1, None), (2, "12 !")], DOCS), fit_languages(labelled)).collect()} == {"und"}

    trie = SpellingTrie(["garbage"], [])
    assert [trie.match(w) for w in ("garbage", "garbge", "garbagge", "gsrbage", "cabbage")] == [2, 1, 1, 1, 0]
    # "garbage" stands for an insult here.
    texts = [(i, f"these {'garbage' if i % 4 == 0 else 'good'} words number w{i}", int(i % 4 == 0)) for i in range(800)]
    model = fit_toxicity(spark.createDataFrame(texts, DOCS + ", toxic int"))
    asked = spark.createDataFrame([(1, "you garbge"), (2, "fine day"), (3, None)], DOCS)
    score = {r.doc_id: r.toxicity for r in score_toxicity(asked, model).collect()}
    assert score[1] > score[2] and score[3] < 0.5 and os.environ["TOKENIZER_DIR"]
