"""Ingest jobs: typing, validation, quarantine and the yearly panel.

Every job takes a Spark session and the folder that holds the delivery tables.
Jobs that publish a table (``quarantine_bad_rows``, ``build_panel``,
``current_panel``) write it when called and return what they wrote; the others
return lazy plans that run when the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import panel as panel_ops
from yearpanel.operators import typing as typing_ops
from yearpanel.sources import store
from yearpanel.sources.tables import read_case_rows, read_suspect_rows

# Moment the historical panel is rebuilt for by default: end of 2012.
DEFAULT_AS_OF = "2012-12-31 23:59:59.999999"


def typed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cases rows: labels decoded from windows-1252, counts and rate parsed."""
    return typing_ops.type_cases(read_case_rows(spark, data_dir))


def typed_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid suspects rows: keys repaired once, total and 15 bands parsed."""
    return typing_ops.type_suspects(read_suspect_rows(spark, data_dir))


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw suspect key with its repaired form, or NULL if invalid."""
    return typing_ops.key_repairs(read_suspect_rows(spark, data_dir))


def invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every checked cell that makes a raw row invalid, naming its column."""
    return typing_ops.invalid_cells(read_case_rows(spark, data_dir), read_suspect_rows(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rows, one each, with the first failing column (lazy)."""
    return typing_ops.quarantine_rows(read_case_rows(spark, data_dir), read_suspect_rows(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of rejected rows and return its content."""
    return store.overwrite_table(quarantine(spark, data_dir), store.table_location(spark, "quarantine"))


def joined_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw pairing of typed cases and suspects (lazy): repeats multiply."""
    return panel_ops.join_sources(typed_cases(spark, data_dir), typed_suspects(spark, data_dir))


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and write the raw-joined panel, replacing earlier output.

    The two writes are independent and run side by side.
    """
    _, joined = store.run_together(
        lambda: quarantine_bad_rows(spark, data_dir),
        lambda: store.overwrite_table(joined_panel(spark, data_dir), store.table_location(spark, "joined_panel")),
    )
    return joined


def panel(
    spark: SparkSession, data_dir: str, as_of: str | None = None, measures: list[str] | None = None
) -> DataFrame:
    """The current panel as a lazy plan: latest valid release per cell and side.

    With ``as_of`` only rows released up to that moment are used; the filter is
    on a raw column and reaches the Parquet scan. ``measures`` limits the panel
    to those measures; an empty list gives its cells alone.
    """
    cases = read_case_rows(spark, data_dir)
    suspects = read_suspect_rows(spark, data_dir)
    if as_of is not None:
        moment = F.lit(as_of).cast("timestamp_ntz")
        cases = cases.where(F.col("released_at") <= moment)
        suspects = suspects.where(F.col("released_at") <= moment)
    return panel_ops.current_panel(typing_ops.type_cases(cases), typing_ops.type_suspects(suspects), measures)


def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and load all releases into the panel tables.

    Each side keeps its latest valid release per (area_id, key, year); the panel
    is their one-to-one join. The folder holds every delivery, so a rerun
    replaces what the last one loaded.
    """
    _, current = store.run_together(
        lambda: quarantine_bad_rows(spark, data_dir),
        lambda: store.upsert_panel(
            spark,
            typed_cases(spark, data_dir),
            typed_suspects(spark, data_dir),
            store.table_location(spark, "panel", scope=data_dir),
            part="all-deliveries",
        ),
    )
    return current


def panel_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The panel as it stood at ``as_of``, from releases published up to then."""
    return panel(spark, data_dir, as_of)


def joined_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` raw-joined rows in key, year and area order."""
    return panel_ops.preview(joined_panel(spark, data_dir), n)


def common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the keys with valid rows on both sides in any year."""
    return panel_ops.common_keys(typed_cases(spark, data_dir), typed_suspects(spark, data_dir))


def join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells (area_id, key, year) that one side has and the other lacks."""
    return panel_ops.join_loss(
        typed_cases(spark, data_dir).select(*panel_ops.CELL_KEYS).distinct(),
        typed_suspects(spark, data_dir).select(*panel_ops.CELL_KEYS).distinct(),
    )


def regained_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows that only appear once round suspect keys are undamaged.

    Spreadsheet software turned keys such as ``346000`` into ``3.46E+05``.
    """
    raw = read_suspect_rows(spark, data_dir)
    damaged = F.col("key").rlike(r"\A[1-9]\.[0-9]{2}E\+05\z")
    original = F.concat(F.substring("key", 1, 1), F.substring("key", 3, 2), F.lit("000"))
    mended = raw.withColumn("key", F.when(damaged, original).otherwise(F.col("key")))
    whole = panel_ops.current_panel(typed_cases(spark, data_dir), typing_ops.type_suspects(mended))
    return whole.join(panel(spark, data_dir, measures=[]), panel_ops.CELL_KEYS, "left_anti")
