"""Toxicity scores: a learned lexicon, matched through spelling mistakes and read in context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.shared import sampled

WORD = re.compile(r"[^\W\d_]+")
#: Marks that open or close a quotation.
QUOTES = "\"“”„«»"
#: Words that announce somebody else's words, in the languages of the corpus.
REPORTING = frozenset(
    "said says wrote writes called calls quote quoted word term dit écrit appelé mot sagte schrieb nannte wort dijo escribió llamó palabra".split()
)


@dataclass(frozen=True)
class Training:
    """Bounds and thresholds of learning.

    At most about ``documents`` labelled texts are read. A term enters the
    lexicon if the share of toxic texts among those that hold it is at least
    ``precision``, by the lower Wilson bound at three standard deviations. Of
    more than ``terms`` such terms, those with the highest bound are taken.
    """

    documents: int = 12_000
    precision: float = 0.35
    terms: int = 5_000
    stem_lengths: tuple[int, ...] = (4, 5, 6)


class SpellingTrie:
    """A trie of terms walked by a Levenshtein automaton of distance one.

    A state is the set of (trie node, mistakes so far) that the letters read
    can stand for; the product of automaton and trie is built as words need it
    and remembered. Most words die after a few letters. ``stems`` match the
    start of a word and only without mistakes, as do terms under five letters.
    """

    def __init__(self, words: list[str], stems: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: dict[int, int] = {}  # node: length of the term
        self._stems: set[int] = set()
        for term in words:
            self._ends[self._insert(term)] = len(term)
        for stem in stems:
            self._stems.add(self._insert(stem))
        self._states: dict[frozenset, int] = {frozenset(): 0, frozenset({(0, 0)}): 1}
        self._sets: list[frozenset] = list(self._states)
        self._moves: list[dict[str, int]] = [{}, {}]
        self._found: list[int] = [0, 0]  # of a state, when a word ends there
        self._prefix: list[bool] = [False, False]

    def _insert(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self._next[node]:
                self._next.append({})
                self._next[node][letter] = len(self._next) - 1
            node = self._next[node][letter]
        return node

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, mistakes in self._sets[state]:
            children = self._next[node]
            if letter in children:
                reached.add((children[letter], mistakes))
            if not mistakes:
                reached.add((node, 1))  # a letter too many
                for other in children.values():
                    reached.add((other, 1))  # a wrong letter
                    if letter in self._next[other]:
                        reached.add((self._next[other][letter], 1))  # a letter missing
        key = frozenset((n, m) for n, m in reached if not m or (n, 0) not in reached)
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._moves.append({})
            self._found.append(self._accepts(key))
            self._prefix.append(any(not m and n in self._stems for n, m in key))
        self._moves[state][letter] = self._states[key]
        return self._states[key]

    def _accepts(self, key: frozenset) -> int:
        if any(not m and n in self._ends for n, m in key):
            return 2
        near = any(m and self._ends.get(n, 0) >= 5 for n, m in key)
        cut = any(not m and self._ends.get(c, 0) >= 5 for n, m in key for c in self._next[n].values())
        return 1 if near or cut else 0

    def match(self, word: str) -> int:
        """2 for a term or a word with a known stem, 1 for a misspelt term, else 0."""
        state = 1
        for letter in word:
            state = self._moves[state].get(letter) or self._step(state, letter)
            if not state:
                return 0
            if self._prefix[state]:
                return 2
        return self._found[state]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the weights of a logistic regression on what a text holds of it."""

    words: list[str]
    stems: list[str]
    weights: tuple[float, ...] = (-3.0, 2.0, 1.0, 0.5)


class Matcher:
    """Counts a text's lexicon hits, with words seen before remembered."""

    def __init__(self, model: ToxicityModel, remembered: int = 400_000):
        self._trie, self._limit = SpellingTrie(model.words, model.stems), remembered
        self._known: dict[str, int] = {}

    def _match(self, word: str) -> int:
        if len(self._known) >= self._limit:
            self._known.clear()
        found = self._known[word] = self._trie.match(word)
        return found

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Direct exact hits, direct misspelt hits and quoted hits, on a log scale.

        A hit is quoted if an odd number of quotation marks stands before it on
        its line and another after it, or if one of the three words before it
        announces speech.
        """
        lower = (text or "").lower()
        known, match = self._known, self._match
        distinct = set(WORD.findall(lower))
        hits = {w: m for w in distinct if (m := known[w] if w in known else match(w))}
        counts = [0, 0, 0]
        if hits:
            for line in lower.splitlines():
                before: list[str] = []
                marks = [i for i, c in enumerate(line) if c in QUOTES]
                for found in WORD.finditer(line):
                    word = found[0]
                    if word in hits:
                        opened = sum(i < found.start() for i in marks)
                        quoted = opened % 2 and opened < len(marks) or not REPORTING.isdisjoint(before[-3:])
                        counts[2 if quoted else 2 - hits[word]] += 1
                    before = before[-2:] + [word]
        return tuple(np.log1p(counts).tolist())


def _term_counts(batches: Iterator[pa.RecordBatch], stem_lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set(WORD.findall((text.as_py() or "").lower()))
            stems = {w[:n] + "*" for w in words for n in stem_lengths if len(w) > n}
            (toxic if label else clean).update(words | stems)
    terms = list(toxic | clean)
    counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, clean)]
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "toxic", "clean"])


def fit_toxicity(labelled: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Learn lexicon and weights from ``labelled`` (doc_id, text, toxic 0 or 1).

    Rows without a label are left out. Which texts are read is decided by a
    hash of doc_id. Without toxic texts, the lexicon is empty and every score low.
    """
    rows = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = rows.select("doc_id").count()
    sample = rows.where(sampled("doc_id", training.documents, max(total, 1))).select("text", "toxic")

    lengths = training.stem_lengths
    counts = sample.mapInArrow(lambda b: _term_counts(b, lengths), "term string, toxic long, clean long")
    n = F.col("toxic") + F.col("clean")
    p = F.col("toxic") / n
    bound = (p + 4.5 / n - 3 * F.sqrt(p * (1 - p) / n + 2.25 / (n * n))) / (1 + 9 / n)
    sums = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    chosen = sums.withColumn("bound", bound).where(F.col("bound") >= training.precision)
    terms = [r["term"] for r in chosen.orderBy(F.desc("bound"), "term").limit(training.terms).collect()]
    words = [t for t in terms if not t.endswith("*") and len(t) > 2]
    model = ToxicityModel(words, [t[:-1] for t in terms if t.endswith("*")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            found = [matcher.features(text.as_py()) for text in batch.column(0)]
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] if found else [pa.array([], pa.float64())] * 3
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["a", "b", "c", "toxic"])

    kinds = sample.mapInArrow(features, "a double, b double, c double, toxic int")
    # Few texts differ in these features, so what returns is their distinct values.
    seen = kinds.groupBy("a", "b", "c", "toxic").count().collect()
    return ToxicityModel(model.words, model.stems, _logistic(np.array([tuple(r) for r in seen], float).reshape(-1, 5)))


def _logistic(rows: np.ndarray) -> tuple[float, ...]:
    """Regularised logistic regression by Newton steps; columns: features, label, count.

    Weights are drawn to those a text deserves where the labels can't tell:
    a direct hit speaks for toxicity, a misspelt one less, a quoted one little.
    """
    prior = np.array(ToxicityModel([], []).weights)
    x, y, count = np.column_stack([np.ones(len(rows)), rows[:, :3]]), rows[:, 3], rows[:, 4]
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (count * (p - y)) + (w - prior)
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(4), slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(np.maximum(w, [-20, 0, 0, 0]).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1, higher: toxic likelier) to each row of ``docs``.

    Only ``text`` is read; null and empty texts get the score of a text without
    hits. All columns stay; one named ``toxicity`` is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, weights = Matcher(model), np.array(model.weights)
        for texts in batches:
            found = np.array([(1.0, *matcher.features(t)) for t in texts]).reshape(-1, 4)
            yield pd.Series(1 / (1 + np.exp(-found @ weights)))

    return docs.withColumn("toxicity", toxicity("text"))
