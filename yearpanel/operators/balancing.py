"""Figures of districts and cities adjusted until they add up to their state's own."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.schemas import BANDS

# Workers get this module's functions with the plan and need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sums may differ from what they should be by this share of a table's total.
EXACT = 1e-10
#: Rows of all tables that are balanced side by side.
ROWS_AT_ONCE = 20_000


def _balanced_rows(weights: np.ndarray, rows: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Each row of ``weights`` times its columns' factors, scaled to its share in ``rows``."""
    scaled = weights * exponents
    return scaled * (rows / scaled.sum(axis=1))[:, None]


def balance(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Scale the rows and columns of many tables to given sums.

    Table t has the rows from ``first[t]`` up to the next table's; ``rows`` are
    the sums that rows should have, ``columns`` those of each table's columns,
    and both add up to the same total. All ``weights`` are above 0, so there is
    exactly one such set of figures.

    Scaling rows and columns in turn finds it, but needs very many turns where
    rows hardly overlap. With rows always scaled to their sums, the logarithms
    of the column factors are the lowest point of a convex function, which
    Newton steps reach in a few dozen turns for any table.
    """
    table = np.repeat(np.arange(len(first)), np.diff([*first, len(weights)]))
    total = columns.sum(axis=1)
    used = columns > 0  # a column that should be empty has the factor 0
    shares, parts = columns / total[:, None], rows / total[table]
    log = np.where(used, 0.0, -np.inf)

    def height(log: np.ndarray) -> np.ndarray:
        inside = np.log((weights * np.exp(log)[table]).sum(axis=1))
        return np.add.reduceat(parts * inside, first) - np.where(used, shares * np.where(used, log, 0), 0).sum(axis=1)

    for _ in range(200):
        figures = _balanced_rows(weights, parts, np.exp(log)[table])
        sums = np.add.reduceat(figures, first, axis=0)
        slope = np.where(used, sums - shares, 0)
        if np.abs(slope).max() <= EXACT:
            break
        of_row = figures / np.maximum(parts, 1e-300)[:, None]
        bend = -np.add.reduceat(figures[:, :, None] * of_row[:, None, :], first, axis=0)
        diagonal = np.arange(columns.shape[1])
        bend[:, diagonal, diagonal] += np.where(used, sums, 1.0)
        # All factors of a table may grow together: that direction is held still.
        bend += (used[:, :, None] & used[:, None, :]) * 1.0
        bend[:, diagonal, diagonal] += 1e-14
        step = np.where(used, -np.linalg.solve(bend, slope[:, :, None])[:, :, 0], 0)
        now, descent, length = height(log), (slope * step).sum(axis=1), np.ones(len(first))
        step *= np.minimum(1, 20 / np.maximum(np.abs(step).max(axis=1), 1e-300))[:, None]
        for _ in range(40):
            after = height(np.where(used, log + length[:, None] * step, log))
            worse = after > now + 1e-4 * length * np.maximum(descent, -1e3) + 1e-15
            if not worse.any():
                break
            length[worse] /= 2
        log = np.where(used, log + length[:, None] * step, log)
        log -= np.where(used, log, -np.inf).max(axis=1)[:, None]
    return _balanced_rows(weights, parts, np.exp(log)[table]) * total[table][:, None]


def _balance_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Balance the tables of each batch, whose rows hold one table each."""
    for batch in batches:
        sizes = batch.column(3).value_lengths().to_numpy()
        start = 0
        while start < len(sizes):
            taken = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), ROWS_AT_ONCE, side="right")))
            part, own = batch.slice(start, taken), sizes[start : start + taken]
            start += taken
            children = part.column(3).flatten()
            counts = np.maximum(children.field("counts").flatten().to_numpy().reshape(-1, len(BANDS)), 0.0)
            suspects = np.maximum(children.field("suspects").to_numpy(), 0.0)
            columns = np.maximum(part.column(4).flatten().to_numpy().reshape(-1, len(BANDS)), 0.0)
            first = np.cumsum(own) - own
            table = np.repeat(np.arange(taken), own)
            rows = columns.sum(axis=1)[table] * suspects / np.add.reduceat(suspects, first)[table]
            figures = np.zeros_like(counts)
            # Tables and rows that should be empty are.
            full = rows > 0
            kept = np.unique(table[full])
            if len(kept):
                new_first = np.searchsorted(table[full], kept)
                figures[full] = balance(counts[full] + 1, rows[full], columns[kept], new_first)
            keys = [part.column(i).take(pa.array(table)) for i in range(3)]
            bands = [pa.array(figures[:, i]) for i in range(len(BANDS))]
            yield pa.RecordBatch.from_arrays([keys[0], children.field("area_id"), *keys[1:], *bands], ["state_area_id", "area_id", "key", "year", *BANDS])


def consistent_bands(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Age figures of each child area, adjusted to its state's figures of the same key and year.

    The adjusted figures of all children add up to the state's count in every
    band, and each child keeps its share of the children's suspects. They are
    the delivered counts plus 1, times a factor of the child and one of the
    band. Negative counts are taken as 0. States or children without panel
    rows, and tables whose children have no suspects, are left out.

    A table is gathered in one row: it has as many entries as the register
    lists areas of one state, whatever the number of keys and years.
    """
    counts = F.array(*[F.col(b).cast("double") for b in BANDS])
    rows = panel.select("area_id", "key", "year", F.col("suspects").cast("double").alias("suspects"), counts.alias("counts"))
    parents = areas.where("parent_area_id is not null").select("area_id", F.col("parent_area_id").alias("state_area_id"))
    groups = ["state_area_id", "key", "year"]
    tables = rows.join(parents, "area_id").groupBy(*groups).agg(
        F.collect_list(F.struct("area_id", "suspects", "counts")).alias("children"), F.sum(F.greatest("suspects", F.lit(0.0))).alias("_all")
    )
    own = rows.select(F.col("area_id").alias("state_area_id"), "key", "year", F.col("counts").alias("own"))
    whole = tables.where("_all > 0").join(own, groups).select(*groups, "children", "own")
    result = "state_area_id long, area_id long, key string, year int, " + ", ".join(f"{b} double" for b in BANDS)
    return whole.mapInArrow(_balance_rows, result)
