"""Curves with the most similar course: exact nearest neighbours, with boxes that rule out most curves.

Curves are dealt into leaves of similar ones, and leaves into blocks. A first
search among nearby leaves tells how far each curve's neighbours can be at
most. Then every block is compared with every other that may hold nearer
curves: the smallest box around a leaf bounds the distance to all its curves
from below, so a curve is compared only with leaves whose box is within reach.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.operators.panel import SERIES_KEYS
from yearpanel.operators.trends import curve_arrays

# Workers get this module's functions with the plan and need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Curves per leaf, and the most leaves; beyond that leaves grow.
LEAF_ROWS, MOST_LEAVES = 1_000, 16_384
#: Curves read to place the leaves' borders, which decide on speed alone.
SAMPLE = 100_000
#: Curves in a first search, and in a block of the second. A task holds two blocks.
FIRST_ROWS, BLOCK_ROWS = 20_000, 200_000
#: Blocks that there are at least, if there are as many leaves, so that all cores have work.
LEAST_BLOCKS = 8
#: Slack for sums that round differently.
SLACK = 1e-9

HELD = "area_id long, key string, shape array<double>, copy int"
FOUND = "shape array<double>, distance double, other_area_id long, other_key string"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def split_borders(rows: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """(year, value) borders that halve ``rows`` again and again, as a binary heap.

    Each border lies at the median of the year in which its rows differ most, or
    below it if no row lies above. ``leaves`` is a power of two.
    """
    borders, level = [], [rows]
    while len(level) < leaves:
        halves = []
        for part in level:
            at = int(part.var(axis=0).argmax()) if len(part) else 0
            values = part[:, at]
            border = float(np.median(values)) if len(part) else 0.0
            if len(part) and border == values.max() > values.min():
                border = float(values[values < border].max())
            borders.append((at, border))
            below = values <= border
            halves += [part[below], part[~below]]
        level = halves
    return borders


def _dealt(borders: list[tuple[int, float]]):
    """Adds the leaf of each curve."""
    years, values = np.array([b[0] for b in borders], int), np.array([b[1] for b in borders], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, node = _matrix(batch.column("shape")), np.zeros(len(batch), np.int64)
            for _ in range((len(borders) + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), years[node]] > values[node])
            yield batch.append_column("leaf", pa.array(node - len(borders)))

    return run


def _gaps(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each box."""
    gaps = np.zeros((len(rows), len(low)))
    for year in range(rows.shape[1]):
        value = rows[:, year, None]
        gaps += np.maximum(np.maximum(low[:, year] - value, value - high[:, year]), 0) ** 2
    return gaps


def _leaves(leaf: np.ndarray) -> list[slice]:
    """Runs of equal numbers in the sorted ``leaf``, none longer than ``LEAF_ROWS``."""
    edges = [0, *(np.flatnonzero(np.diff(leaf)) + 1), len(leaf)]
    return [slice(at, min(at + LEAF_ROWS, end)) for start, end in zip(edges, edges[1:]) for at in range(start, end, LEAF_ROWS)]


def _factors(rows: np.ndarray, centre: np.ndarray, asking: bool) -> tuple[np.ndarray, np.ndarray]:
    """One side of the matrix product that gives squared distances, and the most that they may be wrong by."""
    rows = rows - centre
    squares, ones = (rows**2).sum(axis=1), np.ones(len(rows))
    columns = [-2 * rows, squares, ones] if asking else [rows, ones, squares]
    return np.column_stack(columns).astype(np.float32), 4 * (rows.shape[1] + 8) * np.finfo(np.float32).eps * squares


def _candidates(near: np.ndarray, limit: np.ndarray, slack: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, other) that hold the ``k`` nearest others of each row within ``limit``.

    ``near`` has the squared distances in single precision. What they may be
    wrong by, ``slack``, is added to the limits, so no neighbour is lost.
    """
    hits = np.flatnonzero(~(near > (limit + slack).astype(np.float32)[:, None]))
    if len(hits) > 8 * k * len(near) and near.shape[1] > k:
        nearest = np.partition(near, k - 1, axis=1)[:, k - 1]
        hits = np.flatnonzero(~(near > np.minimum(limit + slack, nearest + 2 * slack).astype(np.float32)[:, None]))
    return np.divmod(hits, near.shape[1])


def nearest_rows(rows: np.ndarray, reach: np.ndarray, leaf: np.ndarray, others: np.ndarray, other_leaf: np.ndarray, k: int):
    """Places and distances of the ``k`` nearest ``others`` of each row, nearest first, none beyond its ``reach``.

    Both sides are sorted by leaf. Where fewer are found, the place is -1 and the distance infinite.
    """
    leaves = _leaves(other_leaf)
    low, high = (np.array([f(others[s], axis=0) for s in leaves]) for f in (np.min, np.max))
    centre = others.mean(axis=0)
    right, right_slack = _factors(others, centre, False)
    left, left_slack = _factors(rows, centre, True)
    place, distance = np.full((len(rows), k), -1), np.full((len(rows), k), np.inf)
    for part in _leaves(leaf):
        some, limit = rows[part], (reach[part] + SLACK) ** 2
        gaps, places, best = _gaps(some, low, high), place[part], distance[part]
        for at in np.argsort(gaps.mean(axis=0)):
            asking = np.flatnonzero(gaps[:, at] <= limit)
            if not len(asking):
                continue
            slack = left_slack[part][asking] + right_slack[leaves[at]].max()
            row, other = _candidates(left[part][asking] @ right[leaves[at]].T, limit[asking], slack, k)
            row, other = asking[row], other + leaves[at].start
            apart = np.sqrt(((some[row] - others[other]) ** 2).sum(axis=1))
            near = apart**2 <= limit[row]
            row, other, apart = row[near], other[near], apart[near]
            # Rank what was found together with the nearest so far.
            changed = np.unique(row)
            row = np.concatenate([np.repeat(changed, k), row])
            other = np.concatenate([places[changed].ravel(), other])
            apart = np.concatenate([best[changed].ravel(), apart])
            order = np.lexsort((apart, row))
            row, other, apart = row[order], other[order], apart[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            first = rank < k
            places[row[first], rank[first]], best[row[first], rank[first]] = other[first], apart[first]
            limit[changed] = np.minimum(limit[changed], (best[changed, -1] + SLACK) ** 2)
    return place, distance


def _first_search(k: int):
    """Adds to each different curve how far its ``k`` nearest curves can be at most, by those of one group."""

    def run(held: pa.Table) -> pa.Table:
        held = held.sort_by("leaf")
        shapes, leaf, asks = _matrix(held["shape"]), held["leaf"].to_numpy(), held["copy"].to_numpy() == 1
        anywhere = np.full(asks.sum(), np.inf)
        _, distance = nearest_rows(shapes[asks], anywhere, leaf[asks], shapes, leaf, k)
        return held.select(["shape", "leaf"]).filter(pa.array(asks)).append_column("reach", pa.array(distance[:, -1]))

    return run


def _second_search(k: int):
    """The ``k`` nearest curves of one block to each curve of another."""

    def run(held: pa.Table, asking: pa.Table) -> pa.Table:
        row = other = np.empty(0, np.int64)
        distance = np.empty(0)
        if len(held) and len(asking):
            held, asking = held.sort_by("leaf"), asking.sort_by("leaf")
            sides = _matrix(asking["shape"]), asking["reach"].to_numpy(), asking["leaf"].to_numpy(), _matrix(held["shape"]), held["leaf"].to_numpy()
            places, distances = nearest_rows(*sides, k)
            row, rank = np.nonzero(places >= 0)
            other, distance = places[row, rank], distances[row, rank]
        others = held.take(pa.array(other))
        columns = [asking["shape"].take(pa.array(row)), pa.array(distance), others["area_id"], others["key"]]
        return pa.table(columns, ["shape", "distance", "other_area_id", "other_key"])

    return run


def _meetings(boxes: pd.DataFrame, years: int) -> pd.DataFrame:
    """For each leaf the blocks that it has to search, and the blocks that have to search it."""
    low, high = (boxes[[f"{edge}{y}" for y in range(years)]].to_numpy() for edge in ("low", "high"))
    block, reach = boxes["block"].to_numpy(), boxes["reach"].to_numpy()
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    searches, searched = [], np.zeros((len(boxes), len(starts)), bool)
    for at in range(len(boxes)):
        apart = np.maximum(np.maximum(low - high[at], low[at] - high), 0)
        near = np.sqrt((apart**2).sum(axis=1)) <= reach[at] + SLACK
        searches.append(np.flatnonzero(np.logical_or.reduceat(near, starts)).tolist())
        searched[near, block[at]] = True
    return pd.DataFrame({"leaf": boxes["leaf"], "block": block, "searches": searches, "searched": [np.flatnonzero(s).tolist() for s in searched]})


def similar_series(curves: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` other series whose ``curves`` (area_id, key, year, value) run closest to each series' own.

    The distance is the Euclidean one over the years, which all curves share.
    Returns area_id, key, rank (from 1), other_area_id, other_key and distance.
    Curves with an undefined value take no part. Among equally distant series
    any may come first.

    Series with equal curves search once, and ``k + 1`` of them stand for all as
    neighbours, so any number of series may have the same curve.
    """
    spark = curves.sparkSession
    series = curve_arrays(curves, SERIES_KEYS).where(~F.exists("values", lambda v: v.isNull()))
    series = series.select(*SERIES_KEYS, F.col("values").alias("shape")).checkpoint()
    copy = F.row_number().over(Window.partitionBy("shape").orderBy(*SERIES_KEYS))
    held = series.withColumn("copy", copy).where(F.col("copy") <= k + 1).checkpoint()

    n = held.count()
    if not n:
        return spark.createDataFrame([], "area_id long, key string, rank int, other_area_id long, other_key string, distance double")
    chosen = F.shiftrightunsigned(F.xxhash64(*SERIES_KEYS), 11) < F.lit(int(min(1.0, SAMPLE / n) * 2**53))
    sample = _matrix(held.where(chosen).select("shape").toArrow()["shape"])
    leaves = 1 << min(MOST_LEAVES.bit_length() - 1, max(0, n // LEAF_ROWS).bit_length())
    held = held.mapInArrow(_dealt(split_borders(sample, leaves)), f"{HELD}, leaf long").checkpoint()

    years = sample.shape[1]
    edges = [f(F.col("shape")[y]).alias(f"{name}{y}") for name, f in (("low", F.min), ("high", F.max)) for y in range(years)]
    boxes = held.groupBy("leaf").agg(F.count("*").alias("rows"), *edges).toPandas().sort_values("leaf", ignore_index=True)  # one row per leaf
    before = boxes["rows"].cumsum() - boxes["rows"]
    firsts = spark.createDataFrame(pd.DataFrame({"leaf": boxes["leaf"], "first": before // FIRST_ROWS}))
    groups = int(before.iloc[-1] // FIRST_ROWS) + 1
    asking = held.join(F.broadcast(firsts), "leaf").repartition(groups, "first").groupBy("first")
    asking = asking.applyInArrow(_first_search(k + 1), "shape array<double>, leaf long, reach double").checkpoint()

    blocks = max(min(LEAST_BLOCKS, len(boxes)), -(-n // BLOCK_ROWS))
    boxes["block"] = pd.factorize(before * blocks // n)[0]
    reach = asking.groupBy("leaf").agg(F.max("reach").alias("reach")).toPandas()  # one row per leaf
    boxes = boxes.merge(reach, "left", "leaf").fillna({"reach": 0.0})
    meetings = F.broadcast(spark.createDataFrame(_meetings(boxes, years), "leaf long, block long, searches array<long>, searched array<long>"))
    pair, tasks = ["asking_block", "held_block"], blocks**2
    asking = asking.join(meetings, "leaf").select("shape", "leaf", "reach", F.col("block").alias(pair[0]), F.explode("searches").alias(pair[1]))
    others = held.join(meetings, "leaf").select(*SERIES_KEYS, "shape", "leaf", F.explode("searched").alias(pair[0]), F.col("block").alias(pair[1]))
    found = others.repartition(tasks, *pair).groupBy(*pair).cogroup(asking.repartition(tasks, *pair).groupBy(*pair)).applyInArrow(_second_search(k + 1), FOUND)
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "other_area_id", "other_key"))), 1, k + 1).alias("near")
    near = found.groupBy("shape").agg(best).checkpoint()

    own = lambda s: (s["other_area_id"] == F.col("area_id")) & (s["other_key"] == F.col("key"))
    others = series.join(near, "shape").select(*SERIES_KEYS, F.slice(F.filter("near", lambda s: ~own(s)), 1, k).alias("near"))
    ranked = others.select(*SERIES_KEYS, F.posexplode("near").alias("rank", "other"))
    return ranked.select(*SERIES_KEYS, (F.col("rank") + 1).alias("rank"), "other.other_area_id", "other.other_key", "other.distance")
