"""Release jobs: repeated deliveries, late first publications and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.operators.panel import CELL_KEYS
from yearpanel.plans.ingest import typed_cases, typed_suspects
from yearpanel.sources.tables import read_case_rows, read_suspect_rows


def _repeated(raw: DataFrame, source: str) -> DataFrame:
    # Grouping on every column treats NULLs as equal, as a row comparison should.
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        F.lit(source).alias("source"),
        "area_id",
        F.col("key").alias("raw_key"),
        "year",
        "released_at",
        "source_file",
        "copies",
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column, with copy counts."""
    return _repeated(read_case_rows(spark, data_dir), "cases").unionByName(
        _repeated(read_suspect_rows(spark, data_dir), "suspects")
    )


def _first_releases(typed: DataFrame, source: str) -> DataFrame:
    return typed.groupBy(*CELL_KEYS).agg(F.min("released_at").alias("first_release")).withColumn(
        "source", F.lit(source)
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells first published after the end of the year following their statistical year."""
    firsts = _first_releases(typed_cases(spark, data_dir), "cases").unionByName(
        _first_releases(typed_suspects(spark, data_dir), "suspects")
    )
    # Years are any 32-bit number: compare them as such, and build dates only near the releases.
    late = firsts.where(F.col("year") <= F.year("first_release") - 2)
    deadline_day = F.when(F.col("year") > -200_000, F.make_date(F.col("year") + 2, F.lit(1), F.lit(1)))
    return late.select(
        "source",
        *CELL_KEYS,
        "first_release",
        F.datediff(F.to_date("first_release"), deadline_day).alias("delay_days"),
    )


def _revisions(typed: DataFrame, source: str, total: str) -> DataFrame:
    distinct_rows = typed.distinct()
    w = Window.partitionBy(*CELL_KEYS).orderBy("released_at", total)
    with_previous = distinct_rows.select(
        *CELL_KEYS,
        "released_at",
        F.lag("released_at").over(w).alias("previous_released_at"),
        F.lag(total).over(w).alias("total_before"),
        F.col(total).alias("total_after"),
        F.row_number().over(w).alias("_position"),
    )
    return with_previous.where(F.col("_position") > 1).select(
        F.lit(source).alias("source"),
        *CELL_KEYS,
        "released_at",
        "previous_released_at",
        "total_before",
        "total_after",
    )


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later valid release that replaced an earlier one for the same cell."""
    return _revisions(typed_cases(spark, data_dir), "cases", "cases").unionByName(
        _revisions(typed_suspects(spark, data_dir), "suspects", "suspects")
    )
