"""Properties on generated panels: exact series are covering series, defined
curves peak at 1, the mean is the mean of defined values, input order does
not matter, and k-means labels every curve once."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from yearpanel.operators import series as series_ops
from yearpanel.operators import trends as trend_ops
from yearpanel.plans import trends as trend_jobs

LO, HI = 2005, 2008

cells = st.lists(
    st.tuples(
        st.integers(1, 3),  # area
        st.sampled_from(["100000", "------", "200000", "1**05"]),
        st.integers(2003, 2010),  # year
        st.integers(0, 50),  # suspects
    ),
    max_size=60,
    unique_by=lambda c: c[:3],
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame(rows, "area_id bigint, key string, year int, suspects int")


def brute_curves(rows):
    series = defaultdict(dict)
    for area, key, year, value in rows:
        if "*" not in key and LO <= year <= HI:
            series[(area, key)][year] = value
    out = {}
    for sk, years in series.items():
        if len(years) == HI - LO + 1:
            peak = max(years.values())
            for y, v in years.items():
                out[(sk[0], sk[1], y)] = None if peak == 0 else v / peak
    return out


@SETTINGS
@given(cells)
def test_curves_and_mean_match_brute_force(spark, rows):
    df = frame(spark, rows)
    got = trend_ops.trend_curves(df, "suspects", LO, HI).collect()
    expected = brute_curves(rows)
    series_rows = {(r.area_id, r.key, r.year): r.value for r in got if not r.is_mean}
    assert series_rows.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and series_rows[k] is None) or math.isclose(series_rows[k], v)
    means = {r.year: r.value for r in got if r.is_mean}
    assert sorted(means) == list(range(LO, HI + 1))
    for y in range(LO, HI + 1):
        defined = [v for (a, k, yy), v in expected.items() if yy == y and v is not None]
        if defined:
            assert math.isclose(means[y], sum(defined) / len(defined))
        else:
            assert means[y] is None
    peaks = defaultdict(float)
    for (a, k, y), v in expected.items():
        if v is not None:
            peaks[(a, k)] = max(peaks[(a, k)], v)
    assert all(math.isclose(p, 1.0) for p in peaks.values())


@SETTINGS
@given(cells)
def test_exact_series_are_covering(spark, rows):
    df = frame(spark, rows)
    exact = {(r.area_id, r.key) for r in series_ops.exact_year_series(df, LO, HI).collect()}
    covering = {(r.area_id, r.key) for r in series_ops.covering_series(df, LO, HI).collect()}
    assert exact <= covering


@SETTINGS
@given(cells, st.randoms())
def test_input_order_does_not_matter(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = trend_ops.trend_curves(frame(spark, rows), "suspects", LO, HI).collect()
    b = trend_ops.trend_curves(frame(spark, shuffled).repartition(3), "suspects", LO, HI).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_shape_clusters_label_every_curve_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    shapes = trend_jobs.curve_shape_clusters(spark, data_dir, k=3).collect()
    curves = trend_jobs.suspect_curves(spark, data_dir)
    series = {(r.area_id, r.key) for r in curves.select("area_id", "key").distinct().collect()}
    undefined = {
        (r.area_id, r.key) for r in curves.groupBy("area_id", "key").count().join(
            curves.where("value is null").select("area_id", "key").distinct(), ["area_id", "key"]
        ).collect()
    }
    assert sorted((r.area_id, r.key) for r in shapes) == sorted(series)
    for r in shapes:
        if (r.area_id, r.key) in undefined:
            assert r.shape == -1 and r.distance is None
        else:
            assert 0 <= r.shape < 3 and r.distance >= 0


def test_curve_shapes_recover_planted_shapes(spark):
    # Made-up curves: three clear shapes (rising, falling, peaked) with noise.
    rnd = random.Random(3)
    years = [f"y{y}" for y in range(13)]
    shapes = [
        [i / 12 for i in range(13)],
        [1 - i / 12 for i in range(13)],
        [1 - abs(i - 6) / 6 for i in range(13)],
    ]
    rows = []
    for n in range(300):
        truth = n % 3
        values = [min(1.0, max(0.0, v + rnd.uniform(-0.05, 0.05))) for v in shapes[truth]]
        rows.append((n, str(truth), *values))
    rows.append((999, "flat", *([None] * 13)))
    schema = "area_id bigint, key string, " + ", ".join(f"{y} double" for y in years)
    wide = spark.createDataFrame(rows, schema)
    got = trend_ops.curve_shapes(wide, ["area_id", "key"], years, k=3).collect()
    assert len(got) == 301
    by_truth = defaultdict(set)
    for r in got:
        if r.key == "flat":
            assert r.shape == -1
        else:
            by_truth[r.key].add(r.shape)
    # Every planted shape maps to exactly one cluster, and clusters differ.
    assert all(len(s) == 1 for s in by_truth.values())
    assert len({next(iter(s)) for s in by_truth.values()}) == 3
