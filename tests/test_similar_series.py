"""Series with a similar course against comparing every pair."""

from __future__ import annotations

import numpy as np

from yearpanel.operators import similar
from yearpanel.plans import trends

CURVES = "area_id long, key string, year int, value double"


def check_against_all_pairs(found, curves: dict[tuple, list[float]], k: int = 3):
    """``found`` holds the right distances, ranks and series for each of ``curves``."""
    names, values = list(curves), np.array(list(curves.values()))
    rows: dict[tuple, list] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        rows.setdefault((r.area_id, r.key), []).append(r)
    assert set(rows) == set(names)
    for name, own in zip(names, values):
        distances = dict(zip(names, np.sqrt(((values - own) ** 2).sum(axis=1))))
        others = [(r.other_area_id, r.other_key) for r in rows[name]]
        expected = sorted(d for other, d in distances.items() if other != name)[:k]
        assert [r["rank"] for r in rows[name]] == list(range(1, len(expected) + 1))
        assert name not in others and len(set(others)) == len(others)
        assert np.allclose([r.distance for r in rows[name]], expected, atol=1e-9)
        assert np.allclose([distances[o] for o in others], expected, atol=1e-9)


def test_made_up_curves_in_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(similar, "LEAF_ROWS", 20)
    rng = np.random.default_rng(5)
    values = np.abs(np.cumsum(rng.normal(size=(500, 6)), axis=1))
    values = values / values.max(axis=1, keepdims=True)
    values[400:] = 1.0  # a fifth of the series have the same curve
    values[390:393] = values[0]  # and four share another one
    curves = {(i % 7, f"{i:06}"): [float(v) for v in row] for i, row in enumerate(values)}
    rows = [(*name, 2005 + y, v) for name, row in curves.items() for y, v in enumerate(row)]
    rows += [(1, "empty", 2005 + y, None) for y in range(6)]
    check_against_all_pairs(similar.similar_series(spark.createDataFrame(rows, CURVES)).collect(), curves)


def test_made_up_curves_in_many_blocks(spark, monkeypatch):
    for name, rows in (("LEAF_ROWS", 10), ("FIRST_ROWS", 30), ("BLOCK_ROWS", 40)):
        monkeypatch.setattr(similar, name, rows)
    rng = np.random.default_rng(6)
    values = rng.random((400, 5))
    values[300:] = values[:100] + rng.normal(scale=1e-7, size=(100, 5))  # closer than single precision tells
    curves = {(i % 7, f"{i:06}"): [float(v) for v in row] for i, row in enumerate(values)}
    rows = [(*name, 2005 + y, v) for name, row in curves.items() for y, v in enumerate(row)]
    check_against_all_pairs(similar.similar_series(spark.createDataFrame(rows, CURVES)).collect(), curves)


def test_leaves_stay_small_where_most_curves_peak_in_one_year():
    rows = np.random.default_rng(7).random((1_000, 3)) / 10
    rows[:, 0] = np.where(np.arange(1_000) % 4, 1.0, 0.0)  # three quarters of the made-up curves
    year, border = similar.split_borders(rows, 2)[0]
    assert 0 < (rows[:, year] > border).sum() < len(rows)


def test_few_or_no_curves(spark):
    rows = [(1, key, year, value) for key, value in (("a", 1.0), ("b", 0.5)) for year in (2005, 2006)]
    table = spark.createDataFrame(rows, CURVES)
    found = similar.similar_series(table).collect()
    assert {(r.key, r["rank"], r.other_key, round(r.distance, 6)) for r in found} == {("a", 1, "b", 0.707107), ("b", 1, "a", 0.707107)}
    assert similar.similar_series(table.limit(0)).count() == 0


def test_curves_of_the_panel(spark, small_dir):
    curves: dict[tuple, dict] = {}
    for r in trends.suspect_curves(spark, small_dir).where("value is not null").collect():
        curves.setdefault((r.area_id, r.key), {})[r.year] = r.value
    found = trends.similar_series(spark, small_dir).collect()
    check_against_all_pairs(found, {name: [years[y] for y in sorted(years)] for name, years in curves.items()})
