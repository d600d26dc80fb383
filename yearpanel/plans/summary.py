"""The one-row ingest report: how many rows survive each step of the ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.operators import typing as typing_ops
from yearpanel.operators.panel import CELL_KEYS, SERIES_KEYS
from yearpanel.plans.series import EXPORT_FIRST_YEAR, EXPORT_LAST_YEAR
from yearpanel.sources.tables import read_case_rows, read_suspect_rows


def _cell_counts(typed: DataFrame, name: str) -> DataFrame:
    return typed.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias(name))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per side, rejected rows, joined rows, panel rows, common keys, complete series.

    Everything but the number of all rows follows from the number of valid rows per
    cell (area, key, year) on each side: the raw pairing has n_cases x
    n_suspects rows per cell, the panel one row per cell present on both
    sides. So the report needs one partial aggregate per side, one join of
    those cell counts and one aggregate per series, and never materialises the
    (possibly multiplied) raw join.
    """
    case_raw = read_case_rows(spark, data_dir)
    suspect_raw = read_suspect_rows(spark, data_dir)
    # Counting all rows needs no column of the tables.
    row_counts = [case_raw.agg(F.count("*").alias("_case_rows")), suspect_raw.agg(F.count("*").alias("_suspect_rows"))]
    cells = _cell_counts(typing_ops.type_cases(case_raw), "_n_cases").join(
        _cell_counts(typing_ops.type_suspects(suspect_raw), "_n_suspects"), CELL_KEYS, "full_outer"
    )
    both = F.col("_n_cases").isNotNull() & F.col("_n_suspects").isNotNull()
    years_both = F.when(both, F.col("year"))
    per_series = cells.groupBy(*SERIES_KEYS).agg(
        F.sum("_n_cases").alias("_valid_cases"),
        F.sum("_n_suspects").alias("_valid_suspects"),
        F.count_if(both).alias("_panel_rows"),
        F.sum(F.when(both, F.col("_n_cases") * F.col("_n_suspects"))).alias("_joined_rows"),
        F.max(F.col("_n_cases").isNotNull()).alias("_has_cases"),
        F.max(F.col("_n_suspects").isNotNull()).alias("_has_suspects"),
        F.min(years_both).alias("_first"),
        F.max(years_both).alias("_last"),
    )
    complete = (
        ~has_wildcard("key")
        & (F.col("_first") == EXPORT_FIRST_YEAR)
        & (F.col("_last") == EXPORT_LAST_YEAR)
        & (F.col("_panel_rows") == EXPORT_LAST_YEAR - EXPORT_FIRST_YEAR + 1)
    )
    series_counts = per_series.agg(
        F.coalesce(F.sum("_valid_cases"), F.lit(0)).alias("case_rows_valid"),
        F.coalesce(F.sum("_valid_suspects"), F.lit(0)).alias("suspect_rows_valid"),
        F.coalesce(F.sum("_joined_rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum("_panel_rows"), F.lit(0)).cast("bigint").alias("panel_rows"),
        F.count_if(F.col("_has_cases") & F.col("_has_suspects")).alias("common_keys"),
        F.count_if(complete).alias("complete_series"),
    )
    stacked = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), row_counts + [series_counts]
    )
    folded = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return folded.select(
        "case_rows_valid",
        "suspect_rows_valid",
        (F.col("_case_rows") + F.col("_suspect_rows") - F.col("case_rows_valid") - F.col("suspect_rows_valid")).alias(
            "rows_rejected"
        ),
        "joined_rows",
        "panel_rows",
        "common_keys",
        "complete_series",
    )
