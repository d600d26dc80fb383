"""Nearest neighbours by angle, found with a forest of sorted hash strings.

Every tree gives each vector a long string of bits, one for the side of each
of its random planes. Vectors at a small angle tend to share long prefixes.
A query starts at its longest match in every tree and then ascends in all
trees at once, one bit at a time, until enough vectors share its prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.shared import materialize, sampled

FOUND = "query_id long, vec_id long, score double"
#: Scores this close may swap places by rounding; such ties are settled by exact sums.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Forest:
    """Size of the forest and how far queries ascend in it.

    ``recall`` is the share of true neighbours to reach. About ``trial_queries``
    queries are compared with every vector, and all queries then ascend as far
    as those needed. About ``sample`` vectors place the planes so that each
    splits the corpus in halves. Both bounds hold for any size of corpus.
    """

    trees: int = 16
    bits: int = 32
    recall: float = 0.95
    trial_queries: int = 300
    sample: int = 10_000
    block_rows: int = 4_096
    seed: int = 7


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0))
    rows = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float)
    if len(rows) % len(column) or len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError("vectors of different lengths have no angle")
    rows = rows.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares then neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that have a direction: no null, zero or non-finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _first_copies(points: DataFrame, copies: int) -> DataFrame:
    """Of equal vectors, the ``copies`` with the smallest ids: no answer needs more."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    return points.distinct().withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= copies).drop("_copy")


class Planes:
    """The random planes of all trees, each moved to the median of a sample."""

    def __init__(self, sample: np.ndarray, forest: Forest):
        self.trees, self.bits = forest.trees, forest.bits
        rng = np.random.default_rng(forest.seed)
        self.normals = rng.normal(size=(sample.shape[1], self.trees * self.bits))
        self.cuts = np.median(sample @ self.normals, axis=0)

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """One number per row and tree; its highest bit is the first of the string."""
        sides = (rows @ self.normals > self.cuts).reshape(len(rows), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits, dtype=np.int64)[::-1])


def _hashed(points: DataFrame, planes: Planes) -> DataFrame:
    def run(batches):
        for batch in batches:
            if len(batch):
                codes = planes.codes(_matrix(batch.column(1)))
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, planes.trees, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "embedding", "codes"])

    kind = points.schema["embedding"].dataType.simpleString()
    return points.mapInArrow(run, f"vec_id long, embedding {kind}, codes array<long>")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest finite scores of one query, and of those tied with the last."""
    if len(scores) > k:
        last = np.partition(scores, len(scores) - k)[-k]
        return np.flatnonzero((scores >= last - ROUNDING) & np.isfinite(scores))
    return np.flatnonzero(np.isfinite(scores))


def _compare(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, first, last, k: int):
    """(query position, row position, score) of each query's nearest among rows[first:last]."""
    found = []
    places = np.arange(len(rows))
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        scores = queries[part] @ rows.T
        reached = (places >= first[part, None]) & (places < last[part, None])
        scores[~reached | (ids == query_ids[part, None])] = -np.inf
        for i, line in enumerate(scores):
            near = _best(line, ids, k)
            exact = (rows[near] * queries[at + i]).sum(axis=1)
            kept = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(kept), at + i), near[kept], exact[kept]))
    return [np.concatenate(c) for c in zip(*found)]


def _exact_neighbours(trial: pa.Table, points: DataFrame, k: int) -> DataFrame:
    """The true nearest of a few queries, from one pass over all points."""
    queries, query_ids = _matrix(trial["embedding"]), trial["vec_id"].to_numpy()

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            everywhere = np.zeros(len(queries), int), np.full(len(queries), len(batch))
            ids = batch.column(0).to_numpy()
            q, r, score = _compare(queries, query_ids, _matrix(batch.column(1)), ids, *everywhere, k)
            columns = [pa.array(query_ids[q]), batch.column(0).take(pa.array(r)), pa.array(score), batch.column(2).take(pa.array(r))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "codes"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = points.mapInArrow(run, FOUND + ", codes array<long>")
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def _prefix_counts(points: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """(tree, depth, prefix, n): how many points share each prefix of up to ``depth`` bits."""
    codes = points.select(F.posexplode("codes").alias("tree", "code"))
    leaves = codes.groupBy("tree", F.shiftright("code", forest.bits - depth).alias("leaf")).agg(F.count("*").alias("n"))
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    prefix = F.expr(f"shiftright(leaf, {depth} - depth)").alias("prefix")
    return levels.groupBy("tree", "depth", prefix).agg(F.sum("n").alias("n"))


def _reach(queries: DataFrame, counts: DataFrame, forest: Forest, depth: int) -> DataFrame:
    """(vec_id, depth, reached): points met by a query that has ascended to ``depth`` in all trees."""
    levels = queries.select("vec_id", F.posexplode("codes").alias("tree", "code")).withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))
    )
    levels = levels.withColumn("prefix", F.expr(f"shiftright(code, {forest.bits} - depth)"))
    return levels.join(counts, ["tree", "depth", "prefix"]).groupBy("vec_id", "depth").agg(F.sum("n").alias("reached"))


def _needed(queries: DataFrame, reach: DataFrame, points: DataFrame, forest: Forest, k: int) -> int:
    """Points that queries must reach so that the trial queries meet their true neighbours."""
    trial = queries.where(sampled("vec_id", forest.trial_queries, max(queries.count(), 1)))
    rows = trial.select("vec_id", "embedding", "codes").toArrow()
    if not len(rows):
        return 1
    near = _exact_neighbours(rows, points, k).toPandas()
    at = {(r["vec_id"], r["depth"]): r["reached"] for r in reach.join(trial.select("vec_id"), "vec_id", "left_semi").collect()}
    codes = dict(zip(rows["vec_id"].to_pylist(), rows["codes"].to_pylist()))
    needs = []
    for query, found in zip(near["query_id"], near["codes"]):
        common = forest.bits - max(int(a ^ b).bit_length() for a, b in [min(zip(codes[query], found), key=lambda c: int(c[0]) ^ int(c[1]))])
        # Met at a common prefix of that length, unless one bit more was already enough.
        needs.append(at.get((query, common + 1), 0) + 1)
    return int(np.quantile(needs, forest.recall, method="higher")) if needs else 1


def _search(points: DataFrame, queries: DataFrame, forest: Forest, counts: DataFrame, block_depth: int, k: int) -> DataFrame:
    """Compare every query with the points under its prefix, block by block.

    A block is a short prefix of one tree, split further where many points or
    many queries meet, so no task holds more than ``block_rows`` of either.
    """
    low = F.expr(f"shiftleft(shiftright(code, {forest.bits} - depth), {forest.bits} - depth)")
    last = F.expr(f"low + shiftleft(1L, {forest.bits} - depth) - 1")
    shift = forest.bits - block_depth
    visits = queries.select(F.col("vec_id").alias("query_id"), "embedding", "depth", F.posexplode("codes").alias("tree", "code"))
    visits = visits.withColumn("low", low).withColumn("last", last)
    visits = visits.withColumn("block", F.explode(F.sequence(F.shiftright("low", shift), F.shiftright("last", shift))))

    split = lambda n: F.ceil(F.col(n) / forest.block_rows).cast("int")
    held = counts.where(F.col("depth") == block_depth).select("tree", F.col("prefix").alias("block"), split("n").alias("parts"))
    asked = visits.groupBy("tree", "block").agg(F.count("*").alias("n")).select("tree", "block", split("n").alias("query_parts"))
    grid = held.join(asked, ["tree", "block"])

    part = lambda id_, parts: F.pmod(F.xxhash64(id_), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    key = ["tree", "block", "part", "query_part"]
    rows = points.select("vec_id", "embedding", F.posexplode("codes").alias("tree", "code")).withColumn("block", F.shiftright("code", shift))
    rows = rows.join(grid, ["tree", "block"]).withColumn("part", part("vec_id", "parts")).withColumn("query_part", every("query_parts"))
    asks = visits.join(grid, ["tree", "block"]).withColumn("query_part", part("query_id", "query_parts")).withColumn("part", every("parts"))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(block) or not len(asking):
            return empty
        block = block.sort_by("code")
        codes, ids, query_ids = (t.to_numpy() for t in (block["code"], block["vec_id"], asking["query_id"]))
        first = np.searchsorted(codes, asking["low"].to_numpy(), side="left")
        end = np.searchsorted(codes, asking["last"].to_numpy(), side="right")
        q, r, score = _compare(_matrix(asking["embedding"]), query_ids, _matrix(block["embedding"]), ids, first, end, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    rows = rows.select(*key, "vec_id", "code", "embedding")
    asks = asks.select(*key, "query_id", "low", "last", "embedding")
    return rows.groupBy(*key).cogroup(asks.groupBy(*key)).applyInArrow(search, FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, forest: Forest = Forest()) -> DataFrame:
    """The ``k`` rows of ``vectors`` at the smallest angle to each row of ``queries``.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score, the cosine in double precision; ties go to the smaller vec_id, and a
    query never finds its own vec_id. Fewer than ``k`` candidates give fewer rows.

    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without vec_id. Repeated rows count once; a vec_id
    with several vectors counts with its best. Vectors of different lengths are
    an error. Extra columns are ignored, and empty tables give no rows.
    """
    points = materialize(_first_copies(_usable(vectors), k + 1), "vectors")
    n = points.count()
    sample = points.where(sampled("vec_id", forest.sample, max(n, 1))).select("embedding").toArrow()
    if not len(sample):
        sample = points.select("embedding").limit(1).toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    planes = Planes(_matrix(sample["embedding"]), forest)
    points = materialize(_hashed(points, planes), "hashed-vectors")
    asking = materialize(_hashed(_usable(queries).distinct(), planes), "hashed-queries")

    level = lambda rows: int(np.clip(np.ceil(np.log2(max(n, 1) / rows)), 0, forest.bits))
    depth = max(level(64), level(forest.block_rows / 2))
    counts = materialize(_prefix_counts(points, forest, depth), "prefix-counts")
    reach = materialize(_reach(asking, counts, forest, depth), "reach")
    # With this many over all trees, one tree alone holds k others.
    enough = max(_needed(asking, reach, points, forest, k), forest.trees * (k + 1))
    deepest = reach.where(F.col("reached") >= enough).groupBy("vec_id").agg(F.max("depth").alias("depth"))
    asking = asking.join(deepest, "vec_id", "left").fillna(0, ["depth"])

    found = _search(points, asking, forest, counts, level(forest.block_rows / 2), k)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
