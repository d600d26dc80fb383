"""Streaming ingest: deliveries arriving in several files and runs, with a
restart in between, end in the same panel and curves as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.compare import normalized
from yearpanel.plans import ingest, trends
from yearpanel.sources import store
from yearpanel.streaming import deadlines
from yearpanel.streaming import releases as streams


def _split_table(source: str, target_dir: str, parts: int) -> list[str]:
    """Write ``source`` as ``parts`` files in reversed row order (late rows first)."""
    table = pq.read_table(source)
    n = table.num_rows
    os.makedirs(target_dir, exist_ok=True)
    order = list(range(parts))[::-1]
    files = []
    for i, p in enumerate(order):
        lo, hi = p * n // parts, (p + 1) * n // parts
        path = os.path.join(target_dir, f"part-{i:03d}.parquet")
        files.append((path, table.slice(lo, hi - lo)))
    return files


@pytest.fixture
def delivered(tmp_path, data_root):
    """A data folder whose row tables are folders that receive files over time."""
    src = os.path.join(data_root, "odd")
    root = tmp_path / "deliveries"
    pending = {}
    for name in ["case_rows", "suspect_rows"]:
        pending[name] = _split_table(os.path.join(src, f"{name}.parquet"), str(root / f"{name}.parquet"), 3)

    def deliver(upto: int) -> None:
        for files in pending.values():
            for path, table in files[:upto]:
                if not os.path.exists(path):
                    pq.write_table(table, path)

    return str(root), deliver


def test_ingest_stream_survives_restart(spark, delivered):
    data_dir, deliver = delivered
    deliver(1)
    first = streams.stream_ingest_releases(spark, data_dir, max_files_per_trigger=1).count()
    assert first > 0
    deliver(3)
    got = streams.stream_ingest_releases(spark, data_dir, max_files_per_trigger=1).collect()
    expected = ingest.panel(spark, data_dir).collect()
    assert normalized(got) == normalized(expected)
    # A further run with nothing new changes nothing.
    again = streams.stream_ingest_releases(spark, data_dir).collect()
    assert normalized(again) == normalized(expected)


def test_curve_stream_matches_batch(spark, delivered):
    data_dir, deliver = delivered
    deliver(2)
    streams.stream_trend_curves(spark, data_dir, max_files_per_trigger=1).count()
    deliver(3)
    got = streams.stream_trend_curves(spark, data_dir, max_files_per_trigger=1).collect()
    expected = trends.trend_curves(spark, data_dir).collect()
    assert normalized(got) == normalized(expected)


def test_long_running_stream_picks_up_new_files(spark, delivered):
    data_dir, deliver = delivered
    deliver(1)
    query = streams.start_ingest_stream(spark, data_dir, interval="1 second")
    try:
        query.processAllAvailable()
        deliver(3)
        query.processAllAvailable()
    finally:
        query.stop()
    tables = streams.stream_tables(spark, data_dir, "stream_panel")
    got = streams.panel_of(spark, data_dir, tables).collect()
    assert normalized(got) == normalized(ingest.panel(spark, data_dir).collect())


def test_a_batch_replayed_after_its_merge_changes_no_curve(spark, delivered, monkeypatch):
    monkeypatch.setattr(store, "MERGE_PARTS", 1)
    data_dir, deliver = delivered
    deliver(3)
    before = streams.stream_trend_curves(spark, data_dir, max_files_per_trigger=1).collect()
    tables = streams.stream_tables(spark, data_dir, "stream_curves")
    last = store.read_table(spark, tables.curves, streams.CURVES).agg({"batch_id": "max"}).first()[0]
    changed = store.read_table(spark, tables.curves, streams.CURVES).where(f"batch_id = {last}").select("area_id", "key").distinct()
    streams.refresh_curves(spark, data_dir, tables, changed.checkpoint(), last)
    assert normalized(streams.stream_trend_curves(spark, data_dir).collect()) == normalized(before)


def _plain_overdue(spark, data_dir):
    """(source, area, year, due, delivered) by going through the register area by area."""
    first = {}
    for source, typed in (("cases", ingest.typed_cases(spark, data_dir)), ("suspects", ingest.typed_suspects(spark, data_dir))):
        for r in typed.where("key = '------'").select("area_id", "year", "released_at").collect():
            place = (source, r.area_id, r.year)
            first[place] = min(first.get(place, r.released_at), r.released_at)
    for area in pq.read_table(os.path.join(data_dir, "areas.parquet")).to_pylist():
        for year in range(area["first_year"], (area["last_year"] or 2021) + 1):
            due = dt.datetime(year + 2, 1, 1) - dt.timedelta(microseconds=1)
            for source in ("cases", "suspects"):
                delivered = first.get((source, area["area_id"], year))
                if delivered is None or delivered > due:
                    yield source, area["area_id"], year, due, delivered


def test_overdue_deliveries_survive_restarts(spark, delivered, data_root):
    data_dir, deliver = delivered
    shutil.copy(os.path.join(data_root, "odd", "areas.parquet"), data_dir)
    deliver(1)
    early = deadlines.overdue_deliveries(spark, data_dir, max_files_per_trigger=1).count()
    deliver(3)
    found = deadlines.overdue_deliveries(spark, data_dir, max_files_per_trigger=1)
    expected = list(_plain_overdue(spark, data_dir))
    assert normalized(found.collect()) == normalized(expected)
    assert 0 < len(expected) < early  # rows that came later withdrew alerts
    assert normalized(deadlines.overdue_deliveries(spark, data_dir).collect()) == normalized(expected)
    now = dt.datetime(2010, 6, 1)
    assert normalized(deadlines.alerts(spark, data_dir, now).collect()) == normalized(r for r in expected if r[3] < now)


def test_stream_sets_aside_what_the_batch_job_does(spark, delivered):
    data_dir, deliver = delivered
    deliver(3)
    found = streams.stream_quarantine(spark, data_dir)
    expected = ingest.quarantine(spark, data_dir)
    assert normalized(found.select(*expected.columns).collect()) == normalized(expected.collect())
    assert found.where("batch_id is null").count() == 0 < found.count()


def _plans_of_writes(monkeypatch):
    """The physical plan of every part that is written from now on."""
    plans, write = [], store.write_part

    def noted(df, location, part):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, location, part)

    monkeypatch.setattr(store, "write_part", noted)
    return plans


@pytest.mark.parametrize("job, writes", [(streams.stream_quarantine, 3), (streams.stream_trend_curves, 4), (streams.stream_ingest_releases, 3)])
def test_batches_are_read_from_their_files_and_not_held_in_memory(spark, delivered, monkeypatch, job, writes):
    data_dir, deliver = delivered
    deliver(1)
    plans = _plans_of_writes(monkeypatch)
    assert job(spark, data_dir).count() > 0
    assert len(plans) == writes
    assert not [p for p in plans if "InMemoryTableScan" in p]
