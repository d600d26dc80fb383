"""Exports: replacing a table with less data, per-key tables, snapshot round
trips, and reading delivery files in both encodings."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from yearpanel.operators import typing as typing_ops
from yearpanel.plans import exports, ingest
from yearpanel.schemas import BANDS, PANEL_COLUMNS
from yearpanel.sources import jdbc, snapshots, store
from yearpanel.sources.delimited import read_case_files, read_suspect_files


def test_rerun_with_less_data_replaces_the_table(spark, data_root):
    big = exports.export_complete_series(spark, os.path.join(data_root, "sf0.01")).count()
    small_dir = os.path.join(data_root, "sf0.001")
    exports.export_complete_series(spark, small_dir)
    table = store.read_table(spark, store.table_location(spark, "complete_series"))
    expected = exports.complete_series_rows(ingest.panel(spark, small_dir))
    assert big > table.count()
    assert normalized(table.collect()) == normalized(expected.select(*PANEL_COLUMNS).collect())
    per_series = table.groupBy("area_id", "key").count().select("count").distinct().collect()
    assert [r[0] for r in per_series] in ([29], [])


def test_per_key_tables(spark, data_root, tmp_path):
    previous = spark.conf.get(store.TABLES_DIR_CONF)
    spark.conf.set(store.TABLES_DIR_CONF, str(tmp_path))
    try:
        data_dir = os.path.join(data_root, "sf0.01")
        written = exports.export_complete_series_per_key(spark, data_dir)
        expected = exports.complete_series_rows(ingest.panel(spark, data_dir))
        assert normalized(written.collect()) == normalized(expected.collect())
        location = store.table_location(spark, "complete_series_by_key")
        folders = {name for name in os.listdir(location) if name.startswith("key=")}
        assert folders == {f"key={r.key}" for r in expected.select("key").distinct().collect()}
        # A rerun on other data replaces its own keys and leaves the others alone.
        small = os.path.join(data_root, "sf0.001")
        exports.export_complete_series_per_key(spark, small)
        after = {name for name in os.listdir(location) if name.startswith("key=")}
        assert folders <= after
    finally:
        spark.conf.set(store.TABLES_DIR_CONF, previous)


def test_snapshot_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    p = ingest.panel(spark, data_dir)
    labels = spark.createDataFrame([("------", "Alle Delikte")], "key string, label string")
    docs = exports.snapshot_documents(p, labels)
    assert docs.where(F.col("kind") == "series").count() == p.select("area_id").distinct().count()
    back = snapshots.import_series(docs).drop("doc_id")
    assert p.where("clearance_rate is null").count() > 0
    assert normalized(back.select(*PANEL_COLUMNS).collect()) == normalized(p.select(*PANEL_COLUMNS).collect())
    checked = snapshots.validate_snapshots(docs).collect()
    assert all(r.valid for r in checked)


def _write(path, text, encoding):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="\n") as f:
        f.write(text)


def test_delivery_files_in_both_encodings(spark, tmp_path):
    # Made-up delivery files for one made-up area.
    label = "Fälle § € – Groß"
    case_header = ";".join(f"h{i}" for i in range(11))
    case_line = ";".join(["010000", label, "2005", "1,234", "-1", "12", "-1", "-1", "-1", "48.7", "-1"])
    note_line = "Quelle: made-up note;;;;;;;;;;"
    _write(str(tmp_path / "R9" / "faelle_2006.csv"), f"{case_header}\n{case_line}\n{note_line}\n", "cp1252")
    suspect_header = ";".join(f"h{i}" for i in range(28))
    cells = ["10000", "Verdächtige – made up", "2005", "1,000"] + ["-1"] * 24
    band_positions = [4, 5, 6, 7, 8, 11, 12, 15, 19, 20, 23, 24, 25, 26, 27]
    for n, pos in enumerate(band_positions):
        cells[pos] = str(n)
    _write(str(tmp_path / "R9" / "tatverdaechtige_2006.csv"), f"{suspect_header}\n{';'.join(cells)}\n", "utf-8")
    released = datetime.datetime(2007, 3, 1, 10)
    deliveries = spark.createDataFrame(
        [("R9/faelle_2006.csv", 9, released), ("R9/tatverdaechtige_2006.csv", 9, released)],
        "path string, area_id bigint, released_at timestamp_ntz",
    )

    case_raw = read_case_files(spark, str(tmp_path), deliveries)
    typed = typing_ops.type_cases(case_raw).collect()
    assert len(typed) == 1
    row = typed[0]
    assert (row.area_id, row.key, row.label, row.year, row.cases, row.attempts, row.clearance_rate) == (
        9, "010000", label, 2005, 1234, 12, 48.7,
    )
    assert typing_ops.failed_case_cells(case_raw).count() == 1
    first = case_raw.first()
    assert (first.source_file, first.released_at) == ("R9/faelle_2006.csv", released)

    suspect_raw = read_suspect_files(spark, str(tmp_path), deliveries)
    s = typing_ops.type_suspects(suspect_raw).collect()[0]
    assert (s.key, s.label, s.suspects) == ("010000", "Verdächtige – made up", 1000)
    assert [s[b] for b in BANDS] == list(range(15))


def test_series_lines_round_trip(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    expected = ingest.panel(spark, data_dir)
    path = str(tmp_path / "series_lines")
    snapshots.write_series_lines(expected, path)
    back = snapshots.read_series_lines(spark, path)
    assert normalized(back.collect()) == normalized(expected.select(*back.columns).collect())


def test_series_lines_reject_missing_fields(spark, tmp_path):
    # A made-up line whose observation lacks the suspect total.
    path = tmp_path / "broken.json"
    for line in ('{"key": "100000", "series": [{"year": 2005, "cases": 1}]}', '{"key": "100000"}'):
        path.write_text(line + "\n", encoding="utf-8")
        with pytest.raises(Exception):
            snapshots.read_series_lines(spark, str(path)).collect()


def test_nest_and_flatten_are_inverse(spark, data_root):
    p = ingest.panel(spark, os.path.join(data_root, "odd"))
    nested = snapshots.nest_series(p, ["area_id", "key"])
    flat = snapshots.flatten_series(nested, ["area_id", "key"])
    assert normalized(flat.select(*PANEL_COLUMNS).collect()) == normalized(p.collect())
    years = nested.select(F.col("series.year").alias("y")).collect()
    assert all(r.y == sorted(r.y) for r in years)
