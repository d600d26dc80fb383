"""Adjusted age figures: both sums hold, and a plain version in turns gives the same."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearpanel.operators.balancing import balance
from yearpanel.plans import areas as jobs
from yearpanel.plans import ingest
from yearpanel.schemas import BANDS
from yearpanel.sources.tables import read_areas


def in_turns(weights, rows, columns, turns=20_000):
    figures = weights.astype(float)
    for _ in range(turns):
        figures *= (columns / np.maximum(figures.sum(axis=0), 1e-300))[None, :]
        figures *= (rows / figures.sum(axis=1))[:, None]
    return figures


def test_many_tables_match_scaling_in_turns():
    draw = np.random.default_rng(1)
    tables = []
    for n in (1, 2, 7, 30):
        weights = draw.integers(0, 50, (n, 5)) * draw.integers(0, 2, (n, 5)) + 1.0
        columns = draw.integers(0, 90, 5) * np.array([1, 1, 0 if n == 7 else 1, 1, 1]) + 1.0 * (n != 7)
        shares = draw.random(n) + 0.01
        tables.append((weights, shares / shares.sum() * columns.sum(), columns))
    first = np.cumsum([0] + [len(t[0]) for t in tables])[:-1]
    found = balance(np.concatenate([t[0] for t in tables]), np.concatenate([t[1] for t in tables]), np.stack([t[2] for t in tables]), first)
    assert found == pytest.approx(np.concatenate([in_turns(*t) for t in tables]), rel=1e-6, abs=1e-6)


def test_rows_that_hardly_overlap_are_balanced():
    weights = np.array([[1e6, 1.0, 1.0], [1.0, 1e6, 1.0], [1.0, 1.0, 1.0]])
    rows, columns = np.array([10.0, 70.0, 20.0]), np.array([60.0, 30.0, 10.0])
    found = balance(weights, rows, columns[None, :], np.array([0]))
    assert found.sum(axis=0) == pytest.approx(columns, abs=1e-6) and found.sum(axis=1) == pytest.approx(rows, abs=1e-6)
    # Odds between any two rows and columns stay those of the weights.
    assert found[0, 0] * found[1, 1] / (found[0, 1] * found[1, 0]) == pytest.approx(1e12, rel=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sums_hold_in_every_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = jobs.consistent_age_figures(spark, data_dir).persist()
    panel = ingest.panel(spark, data_dir)
    parents = read_areas(spark, data_dir).where("parent_area_id is not null").select("area_id", F.col("parent_area_id").alias("state_area_id"))
    keys = ["state_area_id", "key", "year"]
    children = panel.join(parents, "area_id").select(*keys, "area_id", F.greatest("suspects", F.lit(0)).alias("n"))
    states = panel.select(F.col("area_id").alias("state_area_id"), "key", "year", F.array(*[F.greatest(b, F.lit(0)) for b in BANDS]).alias("own"))
    tables = children.groupBy(*keys).agg(F.sum("n").alias("all")).where("`all` > 0").join(states, keys)
    assert found.count() == children.join(tables, keys).count() > 0
    total = F.aggregate("own", F.lit(0.0), lambda a, b: a + b)
    sums = found.groupBy(*keys).agg(F.array(*[F.sum(b) for b in BANDS]).alias("sums")).join(tables, keys)
    off = F.array_max(F.zip_with("sums", "own", lambda a, b: F.abs(a - b)))
    assert sums.where((off > 1e-6 * F.greatest(total, F.lit(1.0)))).count() == 0
    rows = found.select(*keys, "area_id", sum(F.col(b) for b in BANDS).alias("row")).join(children, [*keys, "area_id"]).join(tables, keys)
    assert rows.where(F.abs(F.col("row") - total * F.col("n") / F.col("all")) > 1e-6 * F.greatest(total, F.lit(1.0))).count() == 0
    found.unpersist()
