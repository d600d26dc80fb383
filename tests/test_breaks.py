"""Breaks in a series against trying every split."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from yearpanel.operators.breaks import best_splits, series_breaks


def every_split(n, shortest):
    for k in range(n // shortest):
        for breaks in combinations(range(shortest, n), k):
            edges = [0, *breaks, n]
            if min(np.diff(edges)) >= shortest:
                yield breaks


def plain_breaks(values, shortest=3, penalty=0.2):
    """The cheapest split; within 1e-9 the one with fewer breaks, then the earlier."""
    cost = {b: sum(((run - run.mean()) ** 2).sum() for run in np.split(values, b)) + penalty * len(b) for b in every_split(len(values), shortest)}
    least = min(cost.values())
    return min((len(b), b) for b, c in cost.items() if c <= least + 1e-9)[1]


def test_splits_match_trying_all():
    draw = np.random.default_rng(1)
    for n in (6, 7, 11, 14):
        steps = draw.choice([0.1, 0.5, 0.9, 1.0], (60, n)) * draw.choice([1.0, 0.4], (60, n))
        levels = np.repeat(draw.choice([0.0, 0.5, 1.0], (60, 5)), 3, axis=1)[:, :n]  # many equal costs
        for values in (steps, levels):
            assert [tuple(b) for b in best_splits(values, 3, 0.2)] == [tuple(plain_breaks(v)) for v in values]


def test_breaks_of_made_up_series(spark):
    levels = {"100000": [10] * 5 + [50] * 4, "------": [0] * 8, "200000": [7] * 9, "1**05": [1, 1, 1, 9, 9, 9], "300000": [1, 1, 9, 9, 9], "400000": [-5] * 6}
    years = [1990, 1991, 1993, 1994, 1995, 2000, 2001, 2002, 2010]
    rows = [(1, key, y, v * times) for key, values in levels.items() for times in [1] for y, v in zip(years, values)]
    rows += [(2, "100000", y, v * 3) for y, v in zip(years, levels["100000"])]
    panel = spark.createDataFrame(rows, "area_id long, key string, year int, suspects int")
    found = sorted(map(tuple, series_breaks(panel).collect()))
    assert found == [(1, "100000", 2000, 10.0, 50.0), (2, "100000", 2000, 30.0, 150.0)]
    assert series_breaks(panel.limit(0)).count() == 0
