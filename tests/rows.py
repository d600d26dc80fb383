"""Builders for hand-made raw delivery rows, bound by position like real files.

Ignored positions are filled with -1 so that an off-by-one binding shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yearpanel.schemas import BANDS, CASE_RAW_COLUMNS, SUSPECT_RAW_COLUMNS

CASE_SCHEMA = ", ".join(
    f"{c} {'binary' if c == 'offence' else 'bigint' if c == 'area_id' else 'timestamp_ntz' if c == 'released_at' else 'string'}"
    for c in CASE_RAW_COLUMNS
)
SUSPECT_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'area_id' else 'timestamp_ntz' if c == 'released_at' else 'string'}"
    for c in SUSPECT_RAW_COLUMNS
)


def count_text(n: int | None) -> str | None:
    return None if n is None else f"{n:,}"


def release(year: int, day: int = 1) -> dt.datetime:
    return dt.datetime(year, 3, day, 12, 0, 0)


def case_row(
    key,
    year,
    cases,
    *,
    area_id=1,
    label="Fälle – made up",
    attempts=0,
    rate="50.0",
    released=None,
    cells=None,
):
    """One raw cases row; ``cells`` overrides raw text by column label."""
    year_text = year if isinstance(year, str) or year is None else str(year)
    values = {
        "key": key,
        "offence": None if label is None else bytearray(label.encode("cp1252")),
        "year": year_text,
        "recorded": cases if isinstance(cases, str) or cases is None else count_text(cases),
        "attempted": count_text(attempts),
        "clearance_pct": rate,
        "area_id": area_id,
        "released_at": released or release((int(year) if str(year).isdigit() else 2000) + 1),
        "source_file": f"R{area_id}/faelle.csv",
    }
    values.update(cells or {})
    return tuple(values.get(c, "-1") for c in CASE_RAW_COLUMNS)


def suspect_row(key, year, suspects, *, area_id=1, label="Verdächtige", bands=None, released=None, cells=None):
    """One raw suspects row; bands default to zeros, ``cells`` overrides raw text."""
    year_text = year if isinstance(year, str) or year is None else str(year)
    band_values = bands or [0] * len(BANDS)
    values = {
        "key": key,
        "offence": label,
        "year": year_text,
        "suspects": suspects if isinstance(suspects, str) or suspects is None else count_text(suspects),
        "area_id": area_id,
        "released_at": released or release((int(year) if str(year).isdigit() else 2000) + 1),
        "source_file": f"R{area_id}/tatverdaechtige.csv",
    }
    values.update({b: count_text(v) for b, v in zip(BANDS, band_values)})
    values.update(cells or {})
    return tuple(values.get(c, "-1") for c in SUSPECT_RAW_COLUMNS)


def case_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), CASE_SCHEMA)


def suspect_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), SUSPECT_SCHEMA)
