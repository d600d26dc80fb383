"""Typing and validation of raw delivery rows.

A raw row either types cleanly or is set aside with the cells that failed; no
row is silently lost. All checks are native expressions evaluated row by row in
one narrow stage, so typing never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.functions.cells import (
    count_value,
    decode_cp1252,
    is_count,
    is_rate_or_null,
    parse_rate,
    repair_key,
)
from yearpanel.schemas import (
    BANDS,
    CASE_COUNT_COLUMNS,
    SUSPECT_COUNT_COLUMNS,
    TYPED_CASE_COLUMNS,
    TYPED_SUSPECT_COLUMNS,
)

CASES = "cases"
SUSPECTS = "suspects"


def case_checks() -> list[tuple[str, Column]]:
    """Checked cells of a cases row in position order, with their validity."""
    checks = [(name, is_count(name)) for name in CASE_COUNT_COLUMNS]
    checks.append(("clearance_pct", is_rate_or_null("clearance_pct")))
    return checks


def suspect_checks() -> list[tuple[str, Column]]:
    """Checked cells of a suspects row in position order, with their validity."""
    checks = [("key", repair_key("key").isNotNull())]
    checks += [(name, is_count(name)) for name in SUSPECT_COUNT_COLUMNS]
    return checks


def _all_valid(checks: list[tuple[str, Column]]) -> Column:
    condition = F.lit(True)
    for _, ok in checks:
        condition = condition & ok
    return condition


def type_cases(raw: DataFrame) -> DataFrame:
    """Valid cases rows with decoded labels and parsed counts and rate.

    ``raw`` is a position-bound cases table. Repeated rows stay repeated; the
    key is kept exactly as delivered. Cells are checked in the filter and
    converted without re-checking in the projection, since only valid rows
    reach it.
    """
    return raw.where(_all_valid(case_checks())).select(
        "area_id",
        "key",
        decode_cp1252("offence").alias("label"),
        count_value("year").alias("year"),
        count_value("recorded").alias("cases"),
        count_value("attempted").alias("attempts"),
        parse_rate("clearance_pct").alias("clearance_rate"),
        "released_at",
    ).select(*TYPED_CASE_COLUMNS)


def type_suspects(raw: DataFrame) -> DataFrame:
    """Valid suspects rows with repaired keys and parsed total and bands."""
    return raw.where(_all_valid(suspect_checks())).select(
        "area_id",
        repair_key("key").alias("key"),
        F.col("offence").alias("label"),
        count_value("year").alias("year"),
        count_value("suspects").alias("suspects"),
        *[count_value(band).alias(band) for band in BANDS],
        "released_at",
    ).select(*TYPED_SUSPECT_COLUMNS)


def _checked_cells(checks: list[tuple[str, Column]]) -> Column:
    """Array of (column, value, bad) for every checked cell, in position order."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(name).cast("string").alias("value"),
                (~ok).alias("bad"),
            )
            for name, ok in checks
        ]
    )


def _failed(source: str, raw: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Invalid rows only, each with the array of its failing cells.

    The cheap row check runs first in generated code; the per-cell array (an
    interpreted higher-order function) is built only for the rare bad rows.
    """
    return raw.where(~_all_valid(checks)).select(
        F.lit(source).alias("source"),
        "area_id",
        "source_file",
        "released_at",
        F.col("key").alias("raw_key"),
        F.filter(_checked_cells(checks), lambda cell: cell["bad"]).alias("bad_cells"),
    )


def failed_case_cells(raw: DataFrame) -> DataFrame:
    return _failed(CASES, raw, case_checks())


def failed_suspect_cells(raw: DataFrame) -> DataFrame:
    return _failed(SUSPECTS, raw, suspect_checks())


def invalid_cells(case_raw: DataFrame, suspect_raw: DataFrame) -> DataFrame:
    """One row per raw row and failing checked cell, naming the column."""
    failed = failed_case_cells(case_raw).unionByName(failed_suspect_cells(suspect_raw))
    return failed.select(
        "source",
        "area_id",
        "source_file",
        "released_at",
        "raw_key",
        F.explode("bad_cells").alias("cell"),
    ).select(
        "source",
        "area_id",
        "source_file",
        "released_at",
        "raw_key",
        F.col("cell.column").alias("column"),
        F.col("cell.value").alias("value"),
    )


def quarantine_rows(case_raw: DataFrame, suspect_raw: DataFrame) -> DataFrame:
    """One row per invalid raw row with its first failing column and count."""
    failed = failed_case_cells(case_raw).unionByName(failed_suspect_cells(suspect_raw))
    return failed.select(
        "source",
        "area_id",
        "source_file",
        "released_at",
        "raw_key",
        F.col("bad_cells")[0]["column"].alias("first_bad_column"),
        F.size("bad_cells").alias("n_bad"),
    )


def key_repairs(suspect_raw: DataFrame) -> DataFrame:
    """How each distinct raw suspect key is repaired, or NULL when it cannot be."""
    keys = suspect_raw.select(F.col("key").alias("raw_key")).distinct()
    repaired = keys.withColumn("repaired", repair_key("raw_key"))
    return repaired.withColumn("valid", F.col("repaired").isNotNull())
