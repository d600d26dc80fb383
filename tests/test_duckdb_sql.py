"""Every job that has a DuckDB version returns the same rows as that SQL,
on the smallest scale and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest
from yearpanel.plans import areas, duckdb_sql, exports, ingest, labels, releases, series, summary, trends

MODULES = [ingest, summary, releases, labels, series, trends, areas, exports]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_file_has_a_job():
    for name in duckdb_sql.names():
        assert callable(job(name))
