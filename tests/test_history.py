"""Panel history against the panel rebuilt for single dates, and the forecast against a plain triangle."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.rows import case_frame, case_row, release, suspect_frame, suspect_row
from yearpanel.operators import history, typing
from yearpanel.plans import history as jobs
from yearpanel.plans import ingest
from yearpanel.schemas import PANEL_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_edition_is_the_panel_of_that_date(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    written = jobs.panel_history(spark, data_dir)
    released = [r[0] for r in ingest.typed_cases(spark, data_dir).select("released_at").distinct().orderBy("released_at").collect()]
    moments = [released[len(released) * i // 5] for i in range(5)] + [released[0] - dt.timedelta(days=1), dt.datetime(2050, 1, 1)]
    editions = jobs.panel_editions(spark, data_dir, moments).collect()
    for moment in moments:
        held = [r[1:] for r in editions if r.as_of == moment]
        assert normalized(held) == normalized(ingest.panel_as_of(spark, data_dir, str(moment)).select(*PANEL_COLUMNS).collect())
    current = written.where("valid_to is null").select(*PANEL_COLUMNS)
    assert normalized(current.collect()) == normalized(ingest.panel(spark, data_dir).select(*PANEL_COLUMNS).collect())


def test_periods_begin_with_changes_only(spark):
    # Made-up releases: a repeat, an unchanged revision, a change on each side, and a cell with one side only.
    at = [release(2006 + i) for i in range(6)]
    cases = [case_row("100000", 2005, 5, released=t) for t in (at[0], at[0], at[2])] + [case_row("100000", 2005, 7, released=at[4])]
    cases.append(case_row("200000", 2005, 1))
    suspects = [suspect_row("100000", 2005, n, released=t) for n, t in ((3, at[1]), (3, at[3]), (4, at[4]), (2, at[5]))]
    typed = typing.type_cases(case_frame(spark, cases)), typing.type_suspects(suspect_frame(spark, suspects))
    found = history.panel_history(*typed).orderBy("valid_from").collect()
    assert [(r.cases, r.suspects, r.valid_from, r.valid_to) for r in found] == [(5, 3, at[1], at[4]), (7, 4, at[4], at[5]), (7, 2, at[5], None)]


def plain_forecast(rows):
    """{(key, year): (reported, predicted)} from (area, key, year, cases, released_at), by the triangle itself."""
    latest_year = max(r.released_at.year for r in rows)
    cells = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.released_at, r.cases)):
        cells[r.key, r.year].setdefault(r.area_id, []).append((max(0, r.released_at.year - r.year - 1), r.cases))

    def total(cell, age):
        return sum(([n for a, n in releases if a <= age] or [0])[-1] for releases in cells[cell].values())

    known = lambda year: max(0, latest_year - year - 1)
    result = {}
    for key in {k for k, _ in cells}:
        years = [y for k, y in cells if k == key]
        growth = []
        for age in range(max(map(known, years))):
            both = [y for y in years if known(y) > age]
            lower = sum(total((key, y), age) for y in both)
            growth.append(sum(total((key, y), age + 1) for y in both) / lower if both and lower else 1.0)
        for y in years:
            reported = predicted = total((key, y), known(y))
            for factor in growth[known(y) :]:
                predicted *= factor
            result[key, y] = (reported, predicted)
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_matches_the_whole_triangle(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = ingest.typed_cases(spark, data_dir).where(F.col("year") > 1900).select("area_id", "key", "year", "cases", "released_at")
    expected = plain_forecast(rows.collect())
    found = {(r.key, r.year): (r.reported, r.predicted) for r in history.final_forecast(rows).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert {k: v[1] for k, v in found.items()} == pytest.approx({k: v[1] for k, v in expected.items()})


def test_forecast_of_a_hand_made_triangle(spark):
    # Made-up figures. Year 2005 grows 10, 20, 30 and year 2006 grows 30, 60; year 2007 is new with 8.
    # Growth is 80/40 from age 0 and 30/20 from age 1, so 2006 settles at 90 and 2007 at 24.
    grown = {2005: [10, 20, 30], 2006: [30, 60], 2007: [8], -5: [1]}
    raw = [case_row("100000", y, n, released=release(max(y, 2000) + 1 + i)) for y, ns in grown.items() for i, n in enumerate(ns)]
    found = history.final_forecast(typing.type_cases(case_frame(spark, raw))).collect()
    assert {r.year: (r.reported, r.predicted) for r in found} == {2005: (30, 30), 2006: (60, 90), 2007: (8, 24), -5: (1, 1)}
    assert history.final_forecast(typing.type_cases(case_frame(spark, []))).count() == 0
