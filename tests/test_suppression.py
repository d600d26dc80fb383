"""Published age tables: what the sums give away is worked out by linear algebra."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
import pytest

from yearpanel.operators.suppression import hide_cells
from yearpanel.plans import areas, ingest
from yearpanel.schemas import BANDS
from yearpanel.sources.tables import read_areas


def computable(hidden: np.ndarray) -> bool:
    """Whether row and column sums fix any cell of ``hidden``; a single row has no column sums."""
    cells = np.argwhere(hidden)
    if not len(cells):
        return False
    sums = [cells[:, 0] == r for r in range(hidden.shape[0])]
    sums += [cells[:, 1] == c for c in range(hidden.shape[1])] if len(hidden) > 1 else []
    # A cell is fixed if moving it alone leaves the space of changes that no sum shows.
    _, values, directions = np.linalg.svd(np.array(sums, float))
    free = directions[int((values > 1e-9).sum()) :]
    return bool((np.abs(free).max(axis=0, initial=0) < 1e-9).any())


def check_laws(small: np.ndarray, hidden: np.ndarray) -> None:
    assert (hidden | ~small).all()
    assert not computable(hidden)
    for row, column in np.argwhere(hidden & ~small):
        again = hidden.copy()
        again[row, column] = False
        assert computable(again)


def test_made_up_tables_keep_all_laws():
    draw = np.random.default_rng(1)
    for _ in range(300):
        rows, columns = draw.integers(1, 9), draw.integers(2, 7)
        small = draw.random((rows, columns)) < draw.choice([0.05, 0.2, 0.6])
        masks = hide_cells([int(sum(1 << c for c in np.flatnonzero(r))) for r in small], int(columns))
        check_laws(small, np.array([[bool(m >> c & 1) for c in range(columns)] for m in masks]))


def test_a_table_of_very_many_areas_takes_little_time():
    small = np.random.default_rng(3).random((3000, 15)) < 0.02
    masks = [int(sum(1 << int(c) for c in np.flatnonzero(r))) for r in small]
    before = time.process_time()
    hidden = hide_cells(masks, 15)
    assert time.process_time() - before < 10
    assert all(h & m == m for h, m in zip(hidden, masks))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    parents = {r.area_id: r.parent_area_id for r in read_areas(spark, data_dir).collect() if r.parent_area_id is not None}
    true, published = defaultdict(dict), defaultdict(dict)
    for r in ingest.panel(spark, data_dir, measures=BANDS).collect():
        if r.area_id in parents:
            true[parents[r.area_id], r.key, r.year][r.area_id] = [r[b] for b in BANDS]
    for r in areas.safe_age_tables(spark, data_dir).collect():
        published[r.parent_area_id, r.key, r.year][r.area_id] = [r[b] for b in [*BANDS, "band_sum"]]
    assert set(true) == set(published) and len(true) > 10
    for place, rows in true.items():
        shown = published[place]
        assert set(shown) == set(rows) | ({None} if len(rows) > 1 else set())
        if len(rows) > 1:
            sums = [sum(column) for column in zip(*rows.values())]
            assert shown[None] == [*sums, sum(sums)]
        assert all(shown[a][-1] == sum(counts) for a, counts in rows.items())
        values, cells = np.array(list(rows.values())), [shown[a][:-1] for a in rows]
        hidden = np.array([[c is None for c in row] for row in cells])
        assert all(c is None or c == v for row, own in zip(cells, values) for c, v in zip(row, own))
        check_laws(np.isin(values, (1, 2)), hidden)
