"""Series jobs on the current panel: coverage, counts, gaps and simple lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.operators import series as series_ops
from yearpanel.operators.breaks import series_breaks as find_breaks
from yearpanel.plans.ingest import panel
from yearpanel.schemas import BANDS

# Years a series must hold exactly to be exported.
EXPORT_FIRST_YEAR, EXPORT_LAST_YEAR = 1993, 2021
# Years a series must cover to enter the trend analysis.
TREND_FIRST_YEAR, TREND_LAST_YEAR = 2005, 2017
# Offence key whose suspect counts are looked up by default.
LOOKUP_KEY = "100000"


def complete_series_of(panel_df: DataFrame) -> DataFrame:
    """Non-wildcard series whose years are exactly the export range."""
    return series_ops.exact_year_series(
        series_ops.drop_wildcard_keys(panel_df), EXPORT_FIRST_YEAR, EXPORT_LAST_YEAR
    )


def covering_series_of(panel_df: DataFrame) -> DataFrame:
    """Non-wildcard series that cover every year of the trend range."""
    return series_ops.covering_series(
        series_ops.drop_wildcard_keys(panel_df), TREND_FIRST_YEAR, TREND_LAST_YEAR
    )


def complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose years are exactly 1993-2021, as the export requires."""
    return complete_series_of(panel(spark, data_dir, measures=[]))


def covering_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with every year 2005-2017 (extra years allowed) and their span."""
    return covering_series_of(panel(spark, data_dir, measures=[]))


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series left after the export filter, after the trend filter, and in all.

    One aggregate per series carries both tests, so the panel is computed once.
    The panel holds one row per (area, key, year), so plain counts are year
    counts and no distinct aggregation (with its row expansion) is needed.
    """
    per_series = panel(spark, data_dir, measures=[]).groupBy("area_id", "key").agg(
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
        F.count(F.lit(1)).alias("_years"),
        F.count_if(F.col("year").between(TREND_FIRST_YEAR, TREND_LAST_YEAR)).alias("_trend_years"),
    )
    plain = ~has_wildcard("key")
    exact = (
        plain
        & (F.col("_first") == EXPORT_FIRST_YEAR)
        & (F.col("_last") == EXPORT_LAST_YEAR)
        & (F.col("_years") == EXPORT_LAST_YEAR - EXPORT_FIRST_YEAR + 1)
    )
    covering = plain & (F.col("_trend_years") == TREND_LAST_YEAR - TREND_FIRST_YEAR + 1)
    return per_series.agg(
        F.count_if(exact).alias("exact_complete"),
        F.count_if(covering).alias("covering"),
        F.count(F.lit(1)).alias("all_series"),
    )


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series: its span, years present and missing inside the span,
    and whether it passes the export filter (exact years) and the trend filter
    (covering years). A single aggregate per series over the panel.
    """
    per_series = panel(spark, data_dir, measures=[]).groupBy("area_id", "key").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.count_if(F.col("year").between(TREND_FIRST_YEAR, TREND_LAST_YEAR)).alias("_trend_years"),
    )
    plain = ~has_wildcard("key")
    span = F.col("last_year") - F.col("first_year") + 1
    return per_series.select(
        "area_id",
        "key",
        "first_year",
        "last_year",
        F.col("n_years").cast("int").alias("n_years"),
        (span - F.col("n_years")).cast("int").alias("n_missing"),
        (
            plain
            & (F.col("first_year") == EXPORT_FIRST_YEAR)
            & (F.col("last_year") == EXPORT_LAST_YEAR)
            & (F.col("n_years") == EXPORT_LAST_YEAR - EXPORT_FIRST_YEAR + 1)
        ).alias("exact_export_years"),
        (plain & (F.col("_trend_years") == TREND_LAST_YEAR - TREND_FIRST_YEAR + 1)).alias("covers_trend_years"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing strictly inside each series' span."""
    return series_ops.series_gaps(panel(spark, data_dir, measures=[]))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: how many series, areas and wildcard series the panel holds."""
    return series_ops.year_coverage(panel(spark, data_dir, measures=[]))


def lookup_series(spark: SparkSession, data_dir: str, key: str = LOOKUP_KEY) -> DataFrame:
    """Suspect counts 2005-2017 of ``key`` in every area where it covers the trend range."""
    matching = series_ops.drop_wildcard_keys(series_ops.lookup_series(panel(spark, data_dir, measures=["suspects"]), key))
    rows = series_ops.clip_years(matching, TREND_FIRST_YEAR, TREND_LAST_YEAR)
    w = Window.partitionBy("area_id", "key")
    covered = F.size(F.collect_set("year").over(w))
    return (
        rows.select("area_id", "year", "suspects", covered.alias("_covered"))
        .where(F.col("_covered") == TREND_LAST_YEAR - TREND_FIRST_YEAR + 1)
        .drop("_covered")
    )


def band_sum_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose 15 age bands do not add up to the suspect total."""
    band_sum = sum((F.col(b).cast("bigint") for b in BANDS[1:]), F.col(BANDS[0]).cast("bigint"))
    rows = panel(spark, data_dir).select("area_id", "key", "year", "suspects", band_sum.alias("band_sum"))
    return rows.where(F.col("band_sum") != F.col("suspects")).withColumn(
        "difference", F.col("band_sum") - F.col("suspects")
    )


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which the suspects of a series settled at another level, with the levels before and after."""
    return find_breaks(panel(spark, data_dir, measures=["suspects"]))


def implausible_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and suspects so far from the neighbouring years that someone should check them."""
    measures = ["cases", "suspects"]
    return series_ops.implausible_values(panel(spark, data_dir, measures=measures), measures)
