"""Ranked lexical search of many items at once: two trees, pruned in pairs of nodes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.shared import materialize

#: A term is a longest run of ASCII letters, digits and all other characters beyond ASCII. A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if chr(b).isupper() else b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Numbers in one dense matrix of items or documents by terms, 64 MB in all.
CELLS = 8_000_000
ITEM_LEAF, DOCUMENT_LEAF = 16, 32
#: One document in so many is searched first; its scores are what all others have to beat.
FIRST_SHARE = 32

VECTORS = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Relevance:
    """Relevance of a term that occurs often in a document, in whole numbers.

    ``saturation`` is how slowly further occurrences lose worth, in tenths;
    ``length_percent`` how much long documents count against it.
    """

    saturation: int = 12
    length_percent: int = 25

    def weight(self, documents: int, holding: int) -> int:
        """Worth of a term that ``holding`` of all ``documents`` have."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def impact(self, times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
        """Up to a million, for terms that occur ``times`` in documents of ``length`` terms."""
        long = 100 - self.length_percent + (self.length_percent * length * documents) // max(total, 1)
        return (1_000_000_000 * times) // (1000 * times + self.saturation * long)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for a missing text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class ItemBlock:
    """Some items, and a number for each of their terms."""

    ids: list
    counts: list[Counter]
    terms: dict[bytes, int]


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Items (item_id, text) in blocks whose matrix of items by terms has ``CELLS`` numbers at most."""
    block = ItemBlock([], [], {})
    for row in items.select("item_id", "text").toLocalIterator():
        counts = Counter(terms_of(row.text))
        new = sum(t not in block.terms for t in counts)
        if block.ids and (len(block.ids) + 1) * (len(block.terms) + new) > CELLS:
            yield block
            block = ItemBlock([], [], {})
        for term in counts:
            block.terms.setdefault(term, len(block.terms))
        block.ids.append(row.item_id)
        block.counts.append(counts)
    if block.ids:
        yield block


def _term_vectors(terms: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Length of each document, and how often it has each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                counts = Counter(words)
                shared = counts.keys() & terms.keys()
                lengths.append(len(words))
                found.append([terms[t] for t in shared])
                times.append([counts[t] for t in shared])
            arrays = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n", "terms", "times"])

    return run


class MaximaTree:
    """A balanced binary tree over rows; each node holds its rows' largest value in every column.

    Rows that are alike stand together: each node is halved by how much nearer
    a row is to one than to the other of two rows that differ most. Node i has
    the children 2i + 1 and 2i + 2 and the rows from ``start[i]`` to ``end[i]``
    of ``order``.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.levels = max(0, math.ceil(math.log2(max(1, len(rows)) / leaf)))
        inner = 2**self.levels - 1
        size = 2 * inner + 1
        self.order = np.arange(len(rows))
        self.start, self.end = np.zeros(size, np.int64), np.full(size, len(rows))
        self.inner = inner
        for node in range(inner):
            a, b = self.start[node], self.end[node]
            mine, middle = self.order[a:b], (a + b) // 2
            one = mine[np.argmin(rows[mine] @ rows[mine].mean(axis=0))] if b > a else 0
            other = mine[np.argmin(rows[mine] @ rows[one])] if b > a else 0
            self.order[a:b] = mine[np.argsort(rows[mine] @ (rows[one] - rows[other]), kind="stable")]
            self.start[2 * node + 1], self.end[2 * node + 1] = a, middle
            self.start[2 * node + 2], self.end[2 * node + 2] = middle, b
        self.rows = rows[self.order]
        self.maxima = np.zeros((size, rows.shape[1]), rows.dtype)
        for node in reversed(range(size)):
            if node < inner:
                self.maxima[node] = np.maximum(self.maxima[2 * node + 1], self.maxima[2 * node + 2])
            elif self.end[node] > self.start[node]:
                self.maxima[node] = self.rows[self.start[node] : self.end[node]].max(axis=0)


class BestFound:
    """The ``k`` best documents of each item so far, and the score that the next one has to reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k = k
        self.least = np.maximum(floors, 1)
        self.scores = [np.empty(0, np.int64) for _ in floors]
        self.docs = [np.empty(0, np.int64) for _ in floors]

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[best], docs[best]
        if len(best) == self.k:
            self.least[item] = max(self.least[item], scores[best[-1]])


def search_trees(items: MaximaTree, documents: MaximaTree, doc_ids: np.ndarray, found: BestFound) -> int:
    """Add to ``found`` every document that is among an item's best; returns the pairs of leaves compared.

    The product of two nodes' maxima is at least the score of any item of the
    one with any document of the other. Where it stays below the weakest score
    that the node's items still have to reach, all those pairs are left out.
    ``found`` numbers the items in the order of their tree.
    """
    compared, open_pairs = 0, [(0, 0)]
    while open_pairs:
        item, document = open_pairs.pop()
        mine = slice(items.start[item], items.end[item])
        theirs = slice(documents.start[document], documents.end[document])
        if mine.start == mine.stop or theirs.start == theirs.stop:
            continue
        if items.maxima[item] @ documents.maxima[document] < found.least[mine].min():
            continue
        if item >= items.inner and document >= documents.inner:
            compared += 1
            scores = (items.rows[mine] @ documents.rows[theirs].T).astype(np.int64)
            good = scores >= found.least[mine, None]
            for i in np.flatnonzero(good.any(axis=1)):
                found.add(mine.start + i, scores[i, good[i]], doc_ids[theirs][good[i]])
            continue
        # Halve the node with more rows; the more promising half comes first.
        if document >= documents.inner or (item < items.inner and mine.stop - mine.start > theirs.stop - theirs.start):
            halves = [(2 * item + 1, document), (2 * item + 2, document)]
        else:
            halves = [(item, 2 * document + 1), (item, 2 * document + 2)]
        open_pairs += sorted(halves, key=lambda p: items.maxima[p[0]] @ documents.maxima[p[1]])
    return compared


def _best_of_task(queries: np.ndarray, floors: np.ndarray, k: int, documents: int, total: int, relevance: Relevance):
    """Search all documents of a task, some at a time, for the best of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = MaximaTree(queries, ITEM_LEAF)
        found = BestFound(floors[tree.order], k)
        at_once = max(DOCUMENT_LEAF, CELLS // max(1, queries.shape[1]))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                doc_ids, lengths = (part.column(i).to_numpy() for i in range(2))
                row = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                terms, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                rows = np.zeros((part.num_rows, queries.shape[1]), queries.dtype)
                rows[row, terms] = relevance.impact(times, lengths[row], documents, total)
                side = MaximaTree(rows, DOCUMENT_LEAF)
                search_trees(tree, side, doc_ids[side.order], found)
        if any(map(len, found.docs)):
            item = np.repeat(tree.order, [len(d) for d in found.docs])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (item, np.concatenate(found.docs), np.concatenate(found.scores))], ["item", "doc_id", "score"]
            )

    return run


def _search_block(texts: DataFrame, block: ItemBlock, k: int, relevance: Relevance) -> DataFrame:
    vectors = materialize(texts.mapInArrow(_term_vectors(block.terms), VECTORS).where("n > 0"), "term-vectors")
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(block.terms), relevance.weight(documents, 0))
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = relevance.weight(documents, row["count"])

    largest = max((sum(int(weights[block.terms[t]]) * n for t, n in c.items()) for c in block.counts), default=0) * 1_000_000
    # Doubles hold whole numbers up to 2^53 exactly, and multiply much faster.
    queries = np.zeros((len(block.ids), len(block.terms)), np.float64 if largest < 2**53 else np.int64)
    for i, counts in enumerate(block.counts):
        for term, n in counts.items():
            queries[i, block.terms[term]] = n * weights[block.terms[term]]

    def best(of: DataFrame, floors: np.ndarray) -> DataFrame:
        found = of.mapInArrow(_best_of_task(queries, floors, k, documents, total, relevance), FOUND)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    floors = np.zeros(len(block.ids), np.int64)
    for row in best(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), floors).where(F.col("rank") == k).toLocalIterator():
        floors[row.item] = row.score
    names = texts.sparkSession.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
    return best(vectors, floors).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, relevance: Relevance = Relevance()) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) most relevant to each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, whole and above 0; equal
    scores are ranked by doc_id. An item with fewer such documents has fewer
    rows. Every document is searched, and what pruning leaves out can't be
    among the best.

    Items are searched in blocks of bounded size, each in one pass over the
    documents. Null and empty texts have no terms: such items find nothing, and
    such documents don't count. Documents without doc_id don't count either.
    Repeated documents and items are ranked each for itself, extra columns are
    ignored, no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = texts.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items.select(F.col("item_id").cast("long"), "text")):
        if block.terms:
            found = found.unionByName(_search_block(texts, block, k, relevance))
    return found
