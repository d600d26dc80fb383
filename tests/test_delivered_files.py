"""Delivered files, loaded by Spark, against a plain reading of their bytes."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from yearpanel.operators.trends import trend_curves
from yearpanel.plans import deliveries, ingest
from yearpanel.sources import store
from yearpanel.sources.tables import table_path


def plain_rows(data_dir):
    for f in pq.read_table(os.path.join(data_dir, "delivered_files.parquet")).to_pylist():
        encoding, width = ("cp1252", 11) if f["kind"] == "cases" else ("utf-8-sig", 28)
        lines = [line.removesuffix("\r") for line in f["content"].decode(encoding, errors="replace").split("\n")[1:]]
        for line in filter(None, lines):
            # The csv module ends a row at a lone CR; another character stands in for it.
            cells = [c.replace("\0", "\r") or None for c in next(csv.reader([line.replace("\r", "\0")], delimiter=";"))]
            yield f["kind"], f["area_id"], f["released_at"], f["path"], tuple((cells + [None] * width)[:width])


def loaded_rows(spark, data_dir):
    return [(*r[:4], tuple(r.cells)) for r in deliveries.load_delivered_files(spark, data_dir).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_files_match_their_bytes(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert sorted(loaded_rows(spark, data_dir), key=repr) == sorted(plain_rows(data_dir), key=repr)


def test_odd_lines_of_made_up_files(spark, tmp_path):
    # Blank-only lines, a CR inside a line, blanks around cells, undefined and invalid bytes, and no end of the last line.
    bodies = {
        "cases": b'key;label\r\n100000;"a;""b""";2005\r\n   \r\n\r\n\nx\ry;\x81\x80; 7 \n"";"";1\r\r\nQuelle: x',
        "suspects": "﻿key\n10000;ä;".encode() + b"\xff\n \n\n" + b";".join([b"1"] * 30),
    }
    names = {"cases": "faelle", "suspects": "tatverdaechtige"}
    rows = [
        {"file_id": i, "area_id": i, "kind": kind, "path": f"R {i}+ü/zeitreihe_{names[kind]}_2006.csv", "released_at": dt.datetime(2006, 3, 1), "content": body}
        for i, (kind, body) in enumerate(bodies.items())
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "delivered_files.parquet")
    found = loaded_rows(spark, str(tmp_path))
    assert len(found) == 8 and ("   ",) in {r[4][:1] for r in found}
    expected = [(*r[:4], tuple(c and c.replace("\x81", "�") for c in r[4])) for r in plain_rows(tmp_path)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_curves_from_files_are_those_of_the_panel(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = deliveries.curves_from_files(spark, data_dir).collect()
    panel = store.read_table(spark, store.table_location(spark, "panel_from_files", scope=data_dir))
    assert normalized(found) == normalized(trend_curves(panel).collect())
    loaded = deliveries.load_archive(spark, data_dir)
    assert normalized(panel.collect()) == normalized(ingest.panel(spark, loaded).select(*panel.columns).collect())
    assert panel.where("clearance_rate is null").count() > 0 and len(found) > 13
    rejected = store.read_table(spark, store.table_location(spark, "quarantine_from_files", scope=data_dir))
    assert rejected.count() == ingest.quarantine(spark, loaded).count() > 0
    assert spark.read.parquet(table_path(loaded, "case_rows")).select(F.count("source_file")).first()[0] > 0
