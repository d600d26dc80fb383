"""Snapshot documents: the strict decoder on hand-made bodies, and the Spark
import jobs against a plain-Python reading of the same table."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import normalized
from yearpanel.plans import snapshots as snapshot_jobs
from yearpanel.schemas import OBSERVATION_FIELDS
from yearpanel.sources.snapshots import check_document, import_label_lines, inspect_document


def observation(year=2005, **overrides):
    obs = {name: 1 for name, _ in OBSERVATION_FIELDS}
    obs["year"] = year
    obs["clearanceRate"] = 48.7
    obs.update(overrides)
    return obs


def keyed(members):
    return json.dumps(members)


# Made-up documents for the test; many are broken on purpose.
GOOD_SERIES = keyed({"100000": [observation(2005), observation(2006)], "------": []})


@pytest.mark.parametrize(
    "body,kind,layout,expected",
    [
        (GOOD_SERIES, "series", "keyed", (True, 2)),
        (GOOD_SERIES + "  \n", "series", "keyed", (True, 2)),
        (GOOD_SERIES + " trailing", "series", "keyed", (False, None)),
        (GOOD_SERIES[:-5], "series", "keyed", (False, None)),
        ('{"a": [], "a": []}', "series", "keyed", (False, None)),
        (keyed({"1": [observation(clearanceRate=35)]}), "series", "keyed", (True, 1)),
        (keyed({"1": [observation(suspects="1,806")]}), "series", "keyed", (False, None)),
        (keyed({"1": [observation(suspects=None)]}), "series", "keyed", (False, None)),
        (keyed({"1": [observation(suspects=True)]}), "series", "keyed", (False, None)),
        (keyed({"1": [observation(suspects=1.5)]}), "series", "keyed", (False, None)),
        (keyed({"1": [observation(suspects=2**31)]}), "series", "keyed", (False, None)),
        (keyed({"1": [{**observation(), "extra": "ignored"}]}), "series", "keyed", (True, 1)),
        ('{"1": [' + json.dumps(observation()).replace("48.7", "NaN") + "]}", "series", "keyed", (False, None)),
        (keyed({"1": [{k: v for k, v in observation().items() if k != "attempts"}]}), "series", "keyed", (False, None)),
        (keyed({"100000": "Fälle", "------": "Alle"}), "labels", "keyed", (True, 2)),
        (keyed({"100000": 5}), "labels", "keyed", (False, None)),
        ("[]", "labels", "keyed", (False, None)),
        ("{}", "labels", "keyed", (True, 0)),
        (
            json.dumps({"key": "1", "series": [observation()]}) + "\n\n" + json.dumps({"key": "2", "series": []}) + "\n",
            "series",
            "lines",
            (True, 2),
        ),
        (json.dumps({"key": 1, "series": []}), "series", "lines", (False, None)),
        (json.dumps({"key": "1"}), "series", "lines", (False, None)),
        (json.dumps({"key": "1", "series": []}) + " x", "series", "lines", (False, None)),
    ],
)
def test_check_document(body, kind, layout, expected):
    assert check_document(body, kind, layout) == expected


@pytest.mark.parametrize(
    "body,kind,layout,reason",
    [
        # Made-up documents, broken on purpose; each names the fault that comes first.
        ('{"key": "1", "key": "2"}\n{"key"', "labels", "lines", "syntax"),
        ('{"key": "1", "label": "a"} {"key": "2", "label": "b"}', "labels", "lines", "syntax"),
        ('{"key": "1", "label": "a"}\n \n', "labels", "lines", "syntax"),
        ('{"key": 1}\n{"key": "1", "label": "a", "label": "b"}', "labels", "lines", "repeated member"),
        ('{"key": "1", "label": null}\n{"key": "2"}', "labels", "lines", "missing field"),
        ('{"key": "1", "label": null}', "labels", "lines", "wrong type"),
        ('{"label": "a", "more": [1], "key": "1"}\r\n\r\n', "labels", "lines", None),
        (keyed({"1": [{"year": "2005"}]}), "series", "keyed", "missing field"),
        (keyed({"1": {}}), "series", "keyed", "wrong type"),
    ],
)
def test_first_reason(body, kind, layout, reason):
    assert inspect_document(body, kind, layout)[0] == reason


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_label_lines_match_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = pq.read_table(os.path.join(data_dir, "line_label_snapshots.parquet")).to_pylist()
    valid = [d for d in docs if check_document(d["body"], "labels", "lines")[0]]
    lines = [(d, json.loads(line)) for d in valid for line in d["body"].split("\n") if line.strip()]
    expected = [(d["doc_id"], d["area_id"], line["key"], line["label"]) for d, line in lines]
    assert normalized(snapshot_jobs.import_label_lines(spark, data_dir).collect()) == normalized(expected)


def test_quarantine_holds_each_broken_document_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    expected = []
    for table in ("panel_snapshots", "line_label_snapshots"):
        for d in pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist():
            reason = inspect_document(d["body"], d["kind"], d["layout"])[0]
            if reason:
                expected.append((d["doc_id"], d["body"], reason))
    snapshot_jobs.import_label_snapshots(spark, data_dir)
    got = snapshot_jobs.snapshot_quarantine(spark, data_dir).select("doc_id", "body", "reason").collect()
    assert normalized(got) == normalized(expected)
    assert expected


def _plain_reading(data_dir):
    """Plain-Python import of the keyed documents, as the brute-force version."""
    docs = pq.read_table(os.path.join(data_dir, "panel_snapshots.parquet")).to_pylist()
    series_rows, label_rows = [], []
    for d in docs:
        if d["layout"] != "keyed" or not check_document(d["body"], d["kind"], d["layout"])[0]:
            continue
        content = json.loads(d["body"])
        for key, value in content.items():
            if d["kind"] == "labels":
                label_rows.append((d["doc_id"], d["area_id"], key, value))
            else:
                for obs in value:
                    series_rows.append(
                        (d["doc_id"], d["area_id"], key) + tuple(obs[name] for name, _ in OBSERVATION_FIELDS)
                    )
    return series_rows, label_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_imports_match_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    series_rows, label_rows = _plain_reading(data_dir)
    got_series = snapshot_jobs.import_series_snapshots(spark, data_dir).collect()
    got_labels = snapshot_jobs.import_label_snapshots(spark, data_dir).collect()
    assert normalized(got_series) == normalized(series_rows)
    assert normalized(got_labels) == normalized(label_rows)


def test_validate_covers_every_document(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = pq.read_table(os.path.join(data_dir, "panel_snapshots.parquet")).to_pylist()
    expected = [(d["doc_id"], d["kind"], d["layout"], *check_document(d["body"], d["kind"], d["layout"])) for d in docs]
    got = snapshot_jobs.validate_snapshots(spark, data_dir).collect()
    assert normalized(got) == normalized(expected)
    assert any(not row[3] for row in expected)


def test_trend_from_snapshot_peaks_at_one(spark, data_root):
    rows = snapshot_jobs.trend_curves_from_snapshot(spark, os.path.join(data_root, "sf0.1")).collect()
    series = [r for r in rows if not r.is_mean]
    assert series
    peaks = {}
    for r in series:
        if r.value is not None:
            peaks[(r.doc_id, r.key)] = max(peaks.get((r.doc_id, r.key), 0.0), r.value)
    assert all(abs(v - 1.0) < 1e-12 for v in peaks.values())
    assert sorted(r.year for r in rows if r.is_mean) == list(range(2005, 2018))


def _brute_snapshot_curves(series_rows):
    """Peak-scaled curves over (doc_id, key) series in plain Python."""
    by_series = {}
    for row in series_rows:
        doc_id, key, year, suspects = row[0], row[2], row[3], row[7]
        if "*" in key or not 2005 <= year <= 2017:
            continue
        by_series.setdefault((doc_id, key), []).append((year, suspects))
    out = []
    for (doc_id, key), points in by_series.items():
        if len({y for y, _ in points}) != 13:
            continue
        peak = max(s for _, s in points)
        out += [(doc_id, key, y, None if peak == 0 else s / peak, False) for y, s in points]
    means = []
    for year in range(2005, 2018):
        values = [v for _, _, y, v, _ in out if y == year and v is not None]
        means.append((None, "averages", year, sum(values) / len(values) if values else None, True))
    return out + means


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_trend_from_snapshot_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    series_rows, _ = _plain_reading(data_dir)
    expected = _brute_snapshot_curves(series_rows)
    got = snapshot_jobs.trend_curves_from_snapshot(spark, data_dir).collect()
    assert normalized(got) == normalized(expected)


def _plain_restored(data_dir):
    """The newest valid documents of both tables, read line by line and member by member."""
    docs = [d for t in ("panel_snapshots", "line_label_snapshots") for d in pq.read_table(os.path.join(data_dir, f"{t}.parquet")).to_pylist()]
    labels, newest = {}, {}
    for d in sorted(docs, key=lambda d: (d["written_at"], d["doc_id"])):
        if not check_document(d["body"], d["kind"], d["layout"])[0]:
            continue
        if d["layout"] == "keyed":
            content = json.loads(d["body"])
        else:
            lines = [json.loads(line) for line in d["body"].split("\n") if line.strip()]
            content = {line["key"]: line["label" if d["kind"] == "labels" else "series"] for line in lines}
        if d["kind"] == "labels":
            labels |= content
        else:
            newest[d["area_id"]] = content
    for area_id, content in newest.items():
        for key, series in content.items():
            for obs in {o["year"]: o for o in series}.values():
                yield (area_id, key, labels.get(key), *(obs[name] for name, _ in OBSERVATION_FIELDS))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_restored_panel_matches_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert normalized(snapshot_jobs.restore_panel(spark, data_dir).collect()) == normalized(_plain_restored(data_dir))


def test_label_lines_that_end_in_a_lone_carriage_return(spark):
    # A made-up document whose last line feed is followed by a carriage return.
    docs = spark.createDataFrame(
        [(1, 1, "labels", "lines", '{"key": "100000", "label": "x"}\n\r')], "doc_id long, area_id long, kind string, layout string, body string"
    )
    assert [tuple(r) for r in import_label_lines(docs).collect()] == [(1, 1, "100000", "x")]
