"""Readers for the delivery tables, binding raw columns by position."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.schemas import CASE_RAW_COLUMNS, SUSPECT_RAW_COLUMNS

PANEL_SNAPSHOTS = "panel_snapshots"
LINE_LABEL_SNAPSHOTS = "line_label_snapshots"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bind_by_position(raw: DataFrame, labels: list[str]) -> DataFrame:
    """Rename the first ``len(labels)`` columns of ``raw`` to ``labels``.

    The delivery format defines cells by position; header names in a file are
    not trusted. Extra trailing columns are dropped, too few is an error.
    """
    if len(raw.columns) < len(labels):
        raise ValueError(
            f"expected at least {len(labels)} columns by position, got {len(raw.columns)}"
        )
    return raw.select(
        *[F.col(f"`{name}`").alias(label) for name, label in zip(raw.columns, labels)]
    )


def bind_case_rows(raw: DataFrame) -> DataFrame:
    """Cases delivery rows with positions 0-13 bound to their labels."""
    return bind_by_position(raw, CASE_RAW_COLUMNS)


def bind_suspect_rows(raw: DataFrame) -> DataFrame:
    """Suspects delivery rows with positions 0-30 bound to their labels."""
    return bind_by_position(raw, SUSPECT_RAW_COLUMNS)


def read_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_case_rows(read_table(spark, data_dir, "case_rows"))


def read_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_suspect_rows(read_table(spark, data_dir, "suspect_rows"))


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas")


def read_panel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL_SNAPSHOTS)
