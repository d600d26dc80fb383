"""Near-duplicate documents: fast similarity sketching, banding, exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.components import connected_components
from yearpanel.llm.shared import materialize

#: Members of a bucket that are compared in one block.
BLOCK = 4_096
#: Coordinates of the sketches that tell which pairs between groups need their whole sets.
LONG_SKETCH = 1_024
#: Counters that tell frequent shingles from rare ones.
RARITY_SLOTS = 1 << 18

SKETCHES = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"
SETS = "doc_id long, shingles array<long>"


@dataclass(frozen=True)
class Likeness:
    """When two documents are near duplicates, and how candidates are found.

    Linked are documents whose shingle sets have
    ``100 * intersection >= percent * union``. With 42 bands of 6 coordinates,
    a pair at exactly 80 percent shares no band once in 350,000 pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are what stands between blanks (space, tab to carriage return), with
    A-Z in lower case. Fewer words make one shingle; no words, an empty set.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(hashes) - words + 1
    runs = hashes[:n].copy()
    for i in range(1, words):
        runs = _mix(runs) + hashes[i : i + n]
    return np.unique(_mix(runs))


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    In each of the first ``size`` rounds every element falls into one bin by
    that round's hash, and a bin keeps its smallest (round, value). Most bins
    fill in the first few rounds, after which nothing can change. Round
    ``size + j`` puts all elements into bin j, which fills whatever is left, so
    every coordinate is set and two sets agree in each with their Jaccard
    likeness, as sharply as with independent permutations.
    """
    sketch = np.full(size, np.iinfo(np.uint64).max)
    at_once = int(min(size, max(1, 2 * size // len(elements))))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(size, first + at_once), dtype=np.uint64)[:, None]
        hashed = _mix(elements[None, :] + _mix(rounds + np.uint64(1)))
        bins = ((hashed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(sketch, bins.ravel(), ((rounds << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))).ravel())
        if (sketch >> np.uint64(32)).max() < size:
            return sketch
    empty = np.flatnonzero((sketch >> np.uint64(32)) >= size)
    for j in empty:
        hashed = _mix(elements + _mix(np.uint64([size + j + 1]))) & np.uint64(0xFFFFFFFF)
        sketch[j] = np.uint64((size + int(j)) << 32) | hashed.min()
    return sketch


def _sketch_rows(like: Likeness):
    seeds = np.arange(like.bands, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, bands = [], [], [], []
            for text in batch.column(1):
                elements = shingle_set(text.as_py(), like.shingle_words)
                sizes.append(len(elements))
                digest = xxhash.xxh3_128_digest(elements.tobytes())
                high.append(int.from_bytes(digest[:8], "little", signed=True))
                low.append(int.from_bytes(digest[8:], "little", signed=True))
                if not len(elements):
                    bands.append(None)
                    continue
                rows = similarity_sketch(elements, like.bands * like.band_rows).reshape(like.bands, -1)
                key = seeds
                for column in rows.T:
                    key = _mix(key) + column
                bands.append(_mix(key).view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_high", "set_low", "bands"]
            )

    return run


def _shingle_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of intersections for rows (a, b, shingles of a, shingles of b)."""
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        common = [
            len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True)) for x, y in zip(left, right)
        ]
        sizes = [pa.array([len(x) for x in c], pa.int64()) for c in (left, right)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(common, pa.int64()), *sizes], ["a", "b", "common", "n_a", "n_b"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that are near duplicates by their whole shingle sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    checked = both.mapInArrow(_overlaps, "a long, b long, common long, n_a long, n_b long")
    return checked.where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(RARITY_SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch.column(0).flatten().to_numpy().view(np.uint64)), minlength=RARITY_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """About how many sets hold a shingle, by the last bits of its hash."""
    counted = sets.select("shingles").mapInArrow(_slot_counts, "slot long, n long")
    found = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # at most one row per slot
    counts = np.zeros(RARITY_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _few(sizes, percent: int, equal: bool):
    """How many of its rarest shingles a set must look at to meet every set that it is linked with.

    Linked sets have ``percent`` of the larger one's shingles in common, so the
    rarest common one is among the first of either. The smaller set has to look
    at fewer (``equal``), as the larger one has no fewer shingles than itself.
    """
    common = -(-2 * percent * sizes // (100 + percent)) if equal else -(-percent * sizes // 100)
    return sizes - common + 1


def _outlines(counts: Broadcast, percent: int):
    """Per set one byte of each of ``LONG_SKETCH`` coordinates, and its rarest shingles, the rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.values.to_numpy().view(np.uint64) for x in batch.column(1)]
            sketches = [_mix(similarity_sketch(x, LONG_SKETCH)).astype(np.uint8).tobytes() for x in sets]
            rare = [x[np.lexsort((x, counts.value[_slots(x)]))[: _few(len(x), percent, False)]] for x in sets]
            rare = [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in rare]
            columns = [pa.array(sketches, pa.binary()), pa.array([len(x) for x in sets], pa.int64()), pa.array(rare, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["node", "sketch", "size", "rare"])

    return run


class _RareShingles:
    """Finds the sets of a block that share a rare enough shingle with another set."""

    def __init__(self, rare: list[np.ndarray], sizes: np.ndarray, percent: int):
        self._sizes, self._percent = sizes, percent
        rows = np.repeat(np.arange(len(rare)), [len(r) for r in rare])
        early = np.concatenate([np.arange(len(r)) for r in rare]) < _few(sizes, percent, True)[rows]
        shingles = np.concatenate(rare)
        order = np.argsort(shingles, kind="stable")
        self._shingles, self._rows, self._early = shingles[order], rows[order], early[order]

    def partners(self, rare: np.ndarray, size: int) -> np.ndarray:
        """True for each set of the block that may be linked with this one."""
        found = np.zeros(len(self._sizes), bool)
        few = _few(size, self._percent, True)
        for at in range(0, len(rare), 256):
            some = rare[at : at + 256]
            first, end = (np.searchsorted(self._shingles, some, side) for side in ("left", "right"))
            lengths = end - first
            places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            rows, early = self._rows[places], np.repeat(np.arange(at, at + len(some)) < few, lengths)
            sizes = self._sizes[rows]
            found[rows[(early | (size > sizes)) & (self._early[places] | (sizes > size))]] = True
        return found


def _alike(least: float, percent: int):
    """Pairs (a, b) in one block that may be linked and whose groups differ.

    They share a rare shingle, and their sketches agree in at least ``least`` of
    all places. The first test keeps texts apart that share a template and no
    more. A pair that shares several buckets comes from the smallest of them only.
    """

    def run(block: pa.Table) -> pa.Table:
        nodes, roots, parts, sizes = (block[c].to_numpy() for c in ("node", "root", "own", "size"))
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        rare = [np.frombuffer(r, np.uint32) for r in block["rare"].to_pylist()]
        left, right = np.flatnonzero(parts == block["i"][0].as_py()), np.flatnonzero(parts == block["j"][0].as_py())
        bucket, shared = block["bucket"][0].as_py(), [frozenset(b) for b in block["shared"].to_pylist()]
        found = [np.empty((2, 0), np.int64)]
        held = _RareShingles([rare[y] for y in right], sizes[right], percent) if len(left) and len(right) else None
        for x in left if held else ():
            others = right[held.partners(rare[x], sizes[x]) & (roots[right] != roots[x])]
            same = (sketches[others] == sketches[x]).mean(axis=1)
            # One byte of a coordinate agrees by chance once in 256 times.
            near = nodes[np.array([y for y in others[same >= least] if min(shared[x] & shared[y]) == bucket], np.int64)]
            found.append(np.stack([np.minimum(near, nodes[x]), np.maximum(near, nodes[x])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return run


def _pairs_across(buckets: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a bucket but no group, and may be linked by their rare shingles and sketches.

    Large buckets are compared in blocks. A pair at exactly the wanted likeness
    falls under the bound on sketches about once in a million.
    """
    grouped = buckets.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    split = grouped.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("n")).where("r < s")
    parts = split.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    rest = materialize(grouped.join(parts, "bucket"), "split-buckets")
    members = sets.withColumnRenamed("doc_id", "node").join(rest.select("node").distinct(), "node", "left_semi")
    shared = rest.groupBy("node").agg(F.collect_set("bucket").alias("shared"))  # at most one for each band
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))
    outlines = members.mapInArrow(_outlines(counts, percent), "node long, sketch binary, size long, rare binary")
    rest = rest.join(outlines, "node").join(shared, "node")
    rest = rest.withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rest = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rest = rest.withColumns({"i": F.least("own", "part"), "j": F.greatest("own", "part")})
    wanted = percent / 100
    least = wanted - 4.8 * (wanted * (1 - wanted) / LONG_SKETCH) ** 0.5
    return rest.groupBy("bucket", "i", "j").applyInArrow(_alike(least, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Near-duplicate group of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (doc_id = component_id).

    Equal shingle sets are one node. Sketches put nodes into buckets; in each
    bucket all are compared with its smallest member, whatever its size. Only
    where a bucket then still holds several groups are members of different
    groups compared: first their rare shingles, one of which linked texts always
    share, then their sketches, then the whole sets of those that may be linked,
    so no link between groups is missed and no bucket is expanded into all its pairs.

    A text that is null or has no words is linked with nothing. A row without
    doc_id joins the group of equal texts, but stands for none; alone, its
    component_id is null. Rows that repeat a doc_id count as one document.
    Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(_sketch_rows(like), SKETCHES), "sketches")
    identity = ["set_high", "set_low"]
    nodes = sketches.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("node"))
    nodes = materialize(nodes.where("node is not null"), "set-nodes")
    first = nodes.withColumnRenamed("node", "doc_id")
    member = sketches.join(first, [*identity, "doc_id"]).select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    buckets = materialize(member.join(shared.drop("last"), "bucket").distinct(), "buckets")

    candidates = buckets.select(F.col("node").alias("doc_id")).distinct()
    wanted = texts.join(candidates, "doc_id", "left_semi")
    sets = materialize(wanted.mapInArrow(_shingle_rows(like.shingle_words), SETS).dropDuplicates(["doc_id"]), "shingle-sets")

    pairs = buckets.where("node > pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_confirmed(pairs, sets, like.percent), "near-links")
    roots = connected_components(links)

    across = _pairs_across(buckets, roots, sets, like.percent).join(pairs, ["a", "b"], "left_anti")
    more = materialize(_confirmed(across, sets, like.percent), "near-links")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    groups = nodes.join(roots, "node", "left").select(*identity, F.coalesce("root", "node").alias("component_id"))
    found = sketches.drop("bands").join(groups, identity, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
