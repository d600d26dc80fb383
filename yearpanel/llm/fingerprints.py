"""Document fingerprints from closed syncmers, with built-in functions only.

A run of five words is an anchor if, among the four pairs of neighbouring words
in it, the one with the smallest hash is the first or the last. Whether a run is
an anchor depends on its own words alone, so an edit moves no anchor elsewhere.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN, PAIRS = 5, 4
#: Scripts written without blanks between words.
UNSPACED = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")
#: Longer runs without a blank, such as encoded data, are read character by character.
LONGEST_WORD = 100


def _words(text: Column) -> Column:
    """Words between blanks, in lower case; each character is one in scripts that have no blanks."""
    letters = "".join(rf"\p{{Is{script}}}" for script in UNSPACED)
    spaced = F.regexp_replace(F.lower(text), f"([{letters}])", " $1 ")
    return F.filter(F.split(spaced, r"\s+"), lambda w: w != "")


def _without_long(words: Column) -> Column:
    """The same words, each very long one split into its characters."""
    long = lambda w: F.length(w) > LONGEST_WORD
    split = F.flatten(F.transform(words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))
    return F.when(F.exists(words, long), split).otherwise(words)


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: for each run of words in column ``text``, its hash if it is an anchor, else null.

    The place in the list is the place in the text, so anchors of two texts can
    be matched by position. A text in which no run is an anchor is one as a whole;
    only a text without words has none. What counts as a word is decided where it
    stands, so an edit changes no words elsewhere. Each row is treated by itself,
    repeated ones alike; no rows give no rows.
    """
    words, hashes, pairs, lowest = "_words", "_word_hashes", "_pair_hashes", "_lowest_pairs"
    steps = docs.withColumn(words, _words(F.coalesce(F.col(text), F.lit(""))))
    steps = steps.withColumn(hashes, F.transform(_without_long(F.col(words)), lambda w: F.xxhash64(w)))
    # Lists of different length end in nulls, which the last step cuts off.
    steps = steps.withColumn(pairs, F.zip_with(hashes, _shifted(F.col(hashes), 1), lambda a, b: F.xxhash64(a, b)))
    steps = steps.withColumn(lowest, F.zip_with(pairs, _shifted(F.col(pairs), 1), lambda a, b: F.least(a, b)))
    steps = steps.withColumn(lowest, F.zip_with(lowest, _shifted(F.col(lowest), 2), lambda a, b: F.least(a, b)))
    ends = F.zip_with(pairs, _shifted(F.col(pairs), PAIRS - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    ends = F.zip_with(ends, lowest, lambda e, m: F.when((e["a"] == m) | (e["b"] == m), F.xxhash64(e["a"], e["b"])))
    # The pairs at the ends leave out the word in the middle.
    ends = F.zip_with(ends, _shifted(F.col(hashes), RUN // 2), lambda e, w: F.when(e.isNotNull(), F.xxhash64(e, w)))
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    steps = steps.withColumn(name, F.slice(ends, F.lit(1), F.greatest(F.size(hashes) - RUN + 1, F.lit(0))))
    found = F.when(F.exists(name, lambda h: h.isNotNull()), F.col(name)).otherwise(whole)
    return steps.withColumn(name, found).drop(words, hashes, pairs, lowest)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: all anchors of column ``text`` as 32-bit hashes in their places, null for other runs."""
    found = with_anchors(docs, text, name)
    return found.withColumn(name, F.transform(name, lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor, a dash for each other run."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 8, "0")), "", "-"))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors (Jaccard) among all distinct anchors of two fingerprints.

    Two empty fingerprints are alike.
    """
    common, every = (F.size(F.array_compact(both)) for both in (F.array_intersect(a, b), F.array_union(a, b)))
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, the text of the following document.

    Documents follow by doc_id, then text; the first follows the last. They are
    dealt out in blocks of neighbouring ids with about as many documents each,
    however the ids are spread, so the order needs one shuffle of the texts.
    Rows without doc_id have no successor beyond their own kind; the last of
    them gets an empty text.
    """
    span = docs.agg(F.min("doc_id").alias("a"), F.count("doc_id").alias("n")).first()
    blocks = span["n"] // max(512, int(span["n"] ** 0.5))
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(docs.approxQuantile("doc_id", shares, 1 / (4 * blocks)))) if shares else [0.0]
    splits = [-float("inf"), *bounds, float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="doc_id", outputCol="block", handleInvalid="keep").transform(docs)
    texts = dealt.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "block")

    # One light row per block: which document starts the next one.
    firsts = texts.where("doc_id is not null").groupBy("block").agg(F.min("doc_id").alias("id"))
    following = F.lead("id").over(Window.orderBy("block"))
    firsts = firsts.select("block", F.coalesce(following, F.lit(span["a"])).alias("id"))
    heads = texts.select("doc_id", "text").join(firsts, F.col("doc_id") == F.col("id"))
    heads = heads.groupBy("block").agg(F.min("text").alias("head"))

    order = Window.partitionBy("block").orderBy("doc_id", "text")
    found = texts.withColumn("next_text", F.lead("text").over(order)).join(heads, "block", "left")
    return found.select("doc_id", "text", F.coalesce("next_text", "head", F.lit("")).alias("next_text"))
