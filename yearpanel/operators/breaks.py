"""Years in which the level of a series changed lastingly, by the cheapest split into runs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.operators.panel import SERIES_KEYS

# Workers get this module's functions with the plan and need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Costs that differ by no more count as equal.
TIE = 1e-9
#: Numbers in one table of costs by series, first and last year of a run.
CELLS = 1_000_000


def run_costs(values: np.ndarray, shortest: int) -> np.ndarray:
    """Squared distances from their mean of rows' values i to j - 1, at [row, i, j].

    Runs shorter than ``shortest`` cost infinitely much.
    """
    n = values.shape[1]
    sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(values**2, axis=1), ((0, 0), (1, 0)))
    length = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    total, square = (s[:, None, :] - s[:, :, None] for s in (sums, squares))
    cost = np.maximum(square - total**2 / np.maximum(length, 1), 0)
    return np.where(length >= shortest, cost, np.inf)


def best_splits(values: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """Where each row's cheapest split into runs begins a new run.

    ``rest[k][row, i]`` is the least cost of the values from i on with k
    breaks. Equal costs go to fewer breaks, then to the earlier first
    difference, which a walk from the first run onwards takes.
    """
    n = values.shape[1]
    cost = run_costs(values, shortest)
    rest = [cost[:, :, n]]
    for _ in range(n // shortest - 1):
        rest.append((cost[:, :, :n] + rest[-1][:, None, :n]).min(axis=2) + penalty)
    totals = np.stack([r[:, 0] for r in rest])
    allowed = totals.min(axis=0) + TIE
    number = (totals <= allowed).argmax(axis=0)
    found = []
    for row in range(len(values)):
        breaks, at, left = [], 0, allowed[row]
        for k in range(number[row] - 1, -1, -1):
            following = cost[row, at, :n] + penalty + rest[k][row, :n]
            start = int((following <= max(left, following.min())).argmax())
            left -= cost[row, at, start] + penalty
            breaks.append(start)
            at = start
        found.append(breaks)
    return found


def _level_changes(shortest: int, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years, levels = batch.column(2), batch.column(3)
            lengths = years.value_lengths().to_numpy()
            rows = []
            for n in np.unique(lengths):
                same = np.flatnonzero(lengths == n)
                for part in np.array_split(same, -(-len(same) * int(n + 1) ** 2 // CELLS)):
                    values = levels.take(pa.array(part)).flatten().to_numpy().reshape(len(part), n)
                    scaled = values / values.max(axis=1, keepdims=True)
                    for row, own, breaks in zip(part, values, best_splits(scaled, shortest, penalty)):
                        means = [float(run.mean()) for run in np.split(own, breaks)]
                        rows += [(int(row), years[int(row)][b].as_py(), *means[i : i + 2]) for i, b in enumerate(breaks)]
            at = pa.array([r[0] for r in rows], pa.int64())
            columns = [pa.array([r[i] for r in rows], t) for i, t in ((1, pa.int32()), (2, pa.float64()), (3, pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *columns], [*SERIES_KEYS, "break_year", "level_before", "level_after"]
            )

    return run


def series_breaks(panel: DataFrame, measure: str = "suspects", shortest: int = 3, penalty: float = 0.2) -> DataFrame:
    """Breaks in the level of each series of ``panel``, with the mean level before and after.

    A series is split into runs of at least ``shortest`` years. A split costs
    the squared distances from each run's mean, in shares of the series' peak,
    plus ``penalty`` per break; the cheapest of all splits counts. Missing
    years are skipped. Summary keys, series that never exceed 0 and those too
    short for two runs have no breaks.

    A series' years are gathered in one row, so a row is as long as the years
    covered; series of equal length are then split together.
    """
    rows = panel.where(~has_wildcard("key")).groupBy(*SERIES_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("year", F.col(measure).cast("double").alias("value")))).alias("_points")
    )
    long = rows.where((F.size("_points") >= 2 * shortest) & (F.array_max("_points.value") > 0))
    return long.select(*SERIES_KEYS, F.col("_points.year").alias("years"), F.col("_points.value").alias("values")).mapInArrow(
        _level_changes(shortest, penalty), "area_id long, key string, break_year int, level_before double, level_after double"
    )
