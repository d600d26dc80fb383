"""Exports to a database, with a stand-in that keeps tables in a dictionary.

The address and credentials are made up; nothing is contacted.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests.compare import normalized
from yearpanel.plans import exports, ingest
from yearpanel.sources import jdbc


class StandIn:
    """Tables by name. Statements run on a copy that becomes current at the commit, or at once where ``immediate``."""

    def __init__(self, url: str, immediate: bool):
        self.url, self.immediate = url, immediate
        self.tables, self.open, self.fail_on = {}, None, None
        self.auto = True
        self.seen = []  # what a reader finds after each statement and commit

    def write(self, name: str, rows: list) -> None:
        if self.fail_on and self.fail_on in name:
            raise OSError("made-up failure")
        self.tables = {**self.tables, name.strip('"`'): rows}
        self.seen.append(self.tables)

    # What the library calls on a connection.
    def createStatement(self):
        return self

    def getMetaData(self):
        return self

    def getCatalog(self):
        return None

    getSchema = getCatalog

    def getTables(self, *_):
        self._names = iter([*self.tables])
        return self

    def next(self):
        self._name = next(self._names, None)
        return self._name is not None

    def getString(self, _):
        return self._name

    def setAutoCommit(self, auto):
        self.auto = auto

    def getAutoCommit(self):
        return self.auto

    def execute(self, sql: str):
        now = dict(self.tables if self.open is None else self.open)
        for old, new in re.findall(r"(\S+) (?:RENAME )?TO ([^\s,]+)", sql):
            assert new.strip('"`') not in now
            now[new.strip('"`')] = now.pop(old.strip('"`'))
        if sql.startswith("DROP TABLE "):
            del now[sql.removeprefix("DROP TABLE ").strip('"`')]
        self.open = now
        if self.auto or self.immediate:
            self.commit()

    def commit(self):
        self.tables, self.open = self.open if self.open is not None else self.tables, None
        self.seen.append(self.tables)

    def rollback(self):
        self.open = None

    def close(self):
        pass


@pytest.fixture(params=[("jdbc:postgresql://made-up/db", False), ("jdbc:mysql://made-up/db", True)])
def database(request, spark, monkeypatch):
    found = StandIn(*request.param)
    monkeypatch.setattr(jdbc, "connect", lambda spark, url, properties: found)
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: found.write(table, self._df.collect()))
    settings = {"url": found.url, "user": "made-up", "password": "made-up"}
    for name, value in settings.items():
        spark.conf.set(exports.JDBC_PREFIX + name, value)
    yield found
    for name in settings:
        spark.conf.unset(exports.JDBC_PREFIX + name)


def complete_rows(spark, data_dir):
    return exports.complete_series_rows(ingest.panel(spark, data_dir))


def test_readers_see_whole_editions_only(spark, data_root, database):
    large, small = (os.path.join(data_root, folder) for folder in ("sf0.01", "sf0.001"))
    exports.export_complete_series_to_database(spark, large)
    first = database.tables["complete_series"]
    assert normalized(first) == normalized(complete_rows(spark, large).collect())
    database.seen.clear()
    exports.export_complete_series_to_database(spark, small)
    second = database.tables["complete_series"]
    assert normalized(second) == normalized(complete_rows(spark, small).collect())
    assert all(tables["complete_series"] in (first, second) for tables in database.seen)
    assert set(database.tables) == {"complete_series"}


def test_tables_per_key_change_together(spark, data_root, database):
    database.tables = {"gone": ["old"], "------": ["old"]}
    data_dir = os.path.join(data_root, "sf0.01")
    exports.export_complete_series_per_key_to_database(spark, data_dir)
    expected = complete_rows(spark, data_dir)
    keys = {r.key for r in expected.select("key").distinct().collect()}
    assert set(database.tables) == keys | {"gone"} and "------" in keys
    assert database.tables["gone"] == ["old"]
    published = [len(keys & set(t)) for t in database.seen]
    assert set(published) == {1, len(keys)}
    rows = expected.where(F.col("key") == "------").drop("key").orderBy("year", "area_id").collect()
    assert database.tables["------"] == rows


def test_a_failed_write_leaves_the_published_tables(spark, data_root, database):
    database.tables = {"complete_series": ["old"], "100000": ["old"]}
    before, database.fail_on = dict(database.tables), "_new_"
    data_dir = os.path.join(data_root, "sf0.001")
    with pytest.raises(OSError):
        exports.export_complete_series_to_database(spark, data_dir)
    frames = {"good": spark.range(1), "bad": spark.range(1)}
    database.fail_on = "bad_new"
    with pytest.raises(OSError):
        jdbc.publish(frames, database.url, {})
    assert database.tables == before


def test_a_database_has_to_be_named(spark, data_root):
    with pytest.raises(RuntimeError, match="no database"):
        exports.export_complete_series_to_database(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("name", ["a`b", 'a"b', "x;drop", "", "k" * 51])
def test_unsafe_table_names_are_rejected(spark, name):
    with pytest.raises(ValueError):
        jdbc.publish({name: spark.range(1)}, "jdbc:postgresql://made-up/db", {})
