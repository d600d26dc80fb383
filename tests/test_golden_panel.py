"""A hand-computed panel: join loss, exact against covering years, in-range
peaks, zero series, latest releases and the mean curve."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import case_frame, case_row, release, suspect_frame, suspect_row
from yearpanel.operators import panel as panel_ops
from yearpanel.operators import series as series_ops
from yearpanel.operators import trends as trend_ops
from yearpanel.operators import typing as typing_ops
from yearpanel.plans import ingest
from yearpanel.sources import store


def golden_raw(spark):
    # Made-up deliveries for the test.
    cases = []
    suspects = []
    for y in range(2004, 2008):
        cases.append(case_row("010000", y, 10))
    for y, s in zip(range(2004, 2008), [400, 50, 100, 200]):
        suspects.append(suspect_row("10000", y, s))
    for key, raw_key, values in [
        ("100000", "100000", [2000, 1000, 1500]),
        ("------", "------", [10, 40, 20]),
        ("200000", "200000", [0, 0, 0]),
        ("1**05", "1.00E+05", [9, 9, 9]),
    ]:
        for y, s in zip(range(2005, 2008), values):
            cases.append(case_row(key, y, 10))
            suspects.append(suspect_row(raw_key, y, s))
    for y in range(2005, 2008):
        cases.append(case_row("300000", y, 10))
    suspects += [suspect_row("300000", 2005, 5), suspect_row("300000", 2007, 5)]
    cases.append(case_row("400000", 2005, 1))
    suspects.append(suspect_row("500000", 2005, 1))
    cases.append(case_row("600000", 2005, 1))
    suspects.append(suspect_row("600000", 2006, 1))
    return case_frame(spark, cases), suspect_frame(spark, suspects)


@pytest.fixture(scope="module")
def golden(spark):
    case_raw, suspect_raw = golden_raw(spark)
    cases = typing_ops.type_cases(case_raw)
    suspects = typing_ops.type_suspects(suspect_raw)
    return case_raw, suspect_raw, cases, suspects


def test_row_counts(golden):
    case_raw, suspect_raw, cases, suspects = golden
    assert case_raw.count() == 21 and cases.count() == 21
    assert suspect_raw.count() == 20 and suspects.count() == 20
    joined = panel_ops.join_sources(cases, suspects)
    assert joined.count() == 18
    assert series_ops.drop_wildcard_keys(joined).count() == 15
    assert panel_ops.common_keys(cases, suspects).count() == 7


def test_exact_against_covering(golden):
    *_, cases, suspects = golden
    p = series_ops.drop_wildcard_keys(panel_ops.current_panel(cases, suspects))
    exact = {r.key for r in series_ops.exact_year_series(p, 2005, 2007).collect()}
    covering = {r.key for r in series_ops.covering_series(p, 2005, 2007).collect()}
    assert exact == {"------", "100000", "200000"}
    assert covering == {"------", "100000", "200000", "010000"}


def test_trend_curves(golden):
    *_, cases, suspects = golden
    p = panel_ops.current_panel(cases, suspects)
    rows = trend_ops.trend_curves(p, "suspects", 2005, 2007).collect()
    got = {(r.key, r.year): r.value for r in rows}
    expected = {
        "------": [0.25, 1.0, 0.5],
        "010000": [0.25, 0.5, 1.0],
        "100000": [1.0, 0.5, 0.75],
        "200000": [None, None, None],
        "averages": [0.5, 2 / 3, 0.75],
    }
    assert len(rows) == 15
    for key, values in expected.items():
        for year, value in zip(range(2005, 2008), values):
            actual = got[(key, year)]
            if value is None:
                assert actual is None
            else:
                assert math.isclose(actual, value, rel_tol=1e-12)
    means = [r for r in rows if r.is_mean]
    assert {r.area_id for r in means} == {None}


def test_latest_release_wins_and_invalid_rows_are_ignored(spark):
    cases = [
        case_row("100000", 2005, 10, released=release(2006)),
        case_row("100000", 2005, 12, released=release(2008)),
        # A later delivery whose count is broken: the older valid row stays.
        case_row("100000", 2005, "n/a", released=release(2010)),
        case_row("100000", 2005, 12, released=release(2008)),
    ]
    suspects = [
        suspect_row("100000", 2005, 3, released=release(2006)),
        suspect_row("100000", 2005, 3, released=release(2006)),
    ]
    c = typing_ops.type_cases(case_frame(spark, cases))
    s = typing_ops.type_suspects(suspect_frame(spark, suspects))
    current = panel_ops.current_panel(c, s).collect()
    assert [(r.cases, r.suspects) for r in current] == [(12, 3)]
    # The raw pairing multiplies repeats: 3 valid case rows x 2 suspect rows.
    assert panel_ops.join_sources(c, s).count() == 6


def test_quarantine_names_first_bad_column(spark):
    # Made-up rows for the test, broken on purpose.
    rows = [
        case_row("100000", "x", "1.5", rate="1,5"),
        case_row("Quelle: made-up note line", None, None, label=None, attempts=None, rate=None),
        case_row("100000", 2005, 3),
    ]
    suspect_rows = [suspect_row("abc", 2005, "12 345"), suspect_row("100000", 2005, 1)]
    q = typing_ops.quarantine_rows(case_frame(spark, rows), suspect_frame(spark, suspect_rows))
    got = sorted((r.source, r.raw_key, r.first_bad_column, r.n_bad) for r in q.collect())
    assert got == [
        ("cases", "100000", "year", 3),
        ("cases", "Quelle: made-up note line", "year", 3),
        ("suspects", "abc", "key", 2),
    ]
    cells = typing_ops.invalid_cells(case_frame(spark, rows), suspect_frame(spark, suspect_rows))
    assert cells.where(F.col("source") == "cases").count() == 6
    assert {r.column for r in cells.where(F.col("source") == "suspects").collect()} == {"key", "suspects"}


def test_upsert_is_idempotent_and_latest_wins(spark, tmp_path):
    location = str(tmp_path / "panel")
    first = [case_row("100000", 2005, 10, released=release(2006)), case_row("200000", 2005, 1)]
    later = [case_row("100000", 2005, 12, released=release(2009)), case_row("100000", 2005, 11, released=release(2007))]
    suspects = [suspect_row("100000", 2005, 3), suspect_row("200000", 2005, 4)]
    s = typing_ops.type_suspects(suspect_frame(spark, suspects))
    store.upsert_panel(spark, typing_ops.type_cases(case_frame(spark, first)), s, location)
    once = store.upsert_panel(spark, typing_ops.type_cases(case_frame(spark, later)), s, location).collect()
    twice = store.upsert_panel(spark, typing_ops.type_cases(case_frame(spark, later)), s, location).collect()
    got = sorted((r.key, r.cases, r.suspects) for r in once)
    assert got == [("100000", 12, 3), ("200000", 1, 4)]
    assert sorted((r.key, r.cases, r.suspects) for r in twice) == got
    # An older release arriving late does not replace a newer one.
    stale = [case_row("100000", 2005, 99, released=release(2006, 2))]
    after = store.upsert_panel(spark, typing_ops.type_cases(case_frame(spark, stale)), s, location).collect()
    assert sorted((r.key, r.cases, r.suspects) for r in after) == got


def test_late_rows_boundary_and_revisions(spark, tmp_path):
    import datetime as dt

    from yearpanel.plans import releases

    cases = [
        # First published at the very end of the following year: on time.
        case_row("100000", 2005, 1, released=dt.datetime(2006, 12, 31, 23, 59, 59, 999999)),
        # First published at the first moment of the year after: late, 0 days.
        case_row("200000", 2005, 1, released=dt.datetime(2007, 1, 1, 0, 0, 0)),
        # Late by ten and a half days, then revised twice (one identical repeat).
        case_row("300000", 2005, 5, released=dt.datetime(2007, 1, 11, 12, 0, 0)),
        case_row("300000", 2005, 6, released=dt.datetime(2008, 3, 1)),
        case_row("300000", 2005, 6, released=dt.datetime(2008, 3, 1)),
        case_row("300000", 2005, 7, released=dt.datetime(2009, 3, 1)),
    ]
    folder = tmp_path / "deliveries"
    folder.mkdir()
    case_frame(spark, cases).write.parquet(str(folder / "case_rows.parquet"))
    suspect_frame(spark, [suspect_row("100000", 2005, 1)]).write.parquet(str(folder / "suspect_rows.parquet"))
    late = sorted((r.key, r.delay_days) for r in releases.late_rows(spark, str(folder)).where("source = 'cases'").collect())
    assert late == [("200000", 0), ("300000", 10)]
    revisions = sorted(
        (r.key, r.total_before, r.total_after) for r in releases.revision_log(spark, str(folder)).collect()
    )
    assert revisions == [("300000", 5, 6), ("300000", 6, 7)]


def test_parts_are_merged_replaced_and_stay_readable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_PARTS", 2)
    location = str(tmp_path / "cases")
    rows = lambda *r: spark.createDataFrame(r, "id int, released int")
    newest = lambda df: df.groupBy("id").agg(F.max("released").alias("released"))
    add = lambda df, part: store.upsert_latest(spark, df, location, newest, part)
    first = add(rows((1, 1), (2, 1)), "batch-0")
    for batch in range(1, 6):
        found = add(rows((1, batch), (batch + 10, 1)), f"batch-{batch}")
    again = add(rows((1, 5), (15, 1)), "batch-5")  # a batch applied twice
    expected = {(1, 5), (2, 1), *((b + 10, 1) for b in range(1, 6))}
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in again.collect()} == expected
    assert {tuple(r) for r in first.collect()} == {(1, 1), (2, 1)}


def test_a_stop_before_the_mark_leaves_the_old_content(spark, tmp_path):
    location = str(tmp_path / "table")
    store.overwrite_table(spark.range(3), location)
    spark.range(9).write.parquet(location + "/data-unfinished")  # what a stopped write leaves
    assert store.read_table(spark, location).count() == 3


def test_far_off_years_and_trailing_newlines(spark):
    years = spark.createDataFrame([(1, "a", 2000), (1, "a", 4003), (1, "b", 5), (1, "b", 2147483647)], "area_id long, key string, year int")
    gaps = series_ops.series_gaps(years)
    assert gaps.where("key = 'a'").count() == 2002
    assert gaps.where("key = 'b'").limit(3).count() == 3
    from yearpanel.functions import cells

    row = spark.createDataFrame([("123\n", "48.7\n", "Foo\u00a0 bar\t")], "k string, r string, t string")
    found = row.select(cells.repair_key("k"), cells.parse_rate("r"), cells.collapse_spaces("t")).first()
    assert tuple(found) == (None, None, "foo bar")


def test_repeated_years_stay_repeated_beside_the_mean(spark):
    curves = spark.createDataFrame([(1, "a", 2005, 0.5), (1, "a", 2005, 0.5), (2, "a", 2005, 1.0)], "area_id long, key string, year int, value double")
    found = sorted((r.is_mean, r.area_id or 0, r.value) for r in trend_ops.with_mean_curve(curves, 2005, 2005).collect())
    assert found == [(False, 1, 0.5), (False, 1, 0.5), (False, 2, 1.0), (True, 0, 2 / 3)]


def test_round_keys_written_as_powers_of_ten_are_regained(spark, tmp_path):
    # Made-up deliveries: two damaged round keys, a whole one, and a damaged one that no case row has.
    cases = [case_row(key, 2005, 10) for key in ("346000", "100000", "200000")]
    suspects = [suspect_row(key, 2005, n) for n, key in enumerate(("3.46E+05", "1.00E+05", "200000", "5.00E+05"), 1)]
    case_frame(spark, cases).write.parquet(str(tmp_path / "case_rows.parquet"))
    suspect_frame(spark, suspects).write.parquet(str(tmp_path / "suspect_rows.parquet"))
    found = ingest.regained_panel_rows(spark, str(tmp_path)).collect()
    assert sorted((r.key, r.suspects) for r in found) == [("100000", 2), ("346000", 1)]
