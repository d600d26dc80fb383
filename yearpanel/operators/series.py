"""Series selection: year clipping and coverage tests on (area_id, key) series.

A series holds at most one row per year of a few decades, so every per-series
group is small and bounded; grouping on (area_id, key) never creates a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard

SERIES_KEYS = ["area_id", "key"]


def _check_range(lo: int, hi: int) -> None:
    if lo > hi:
        raise ValueError(f"empty year range {lo}..{hi}")


def drop_wildcard_keys(df: DataFrame) -> DataFrame:
    """Drop summary keys that contain ``*``; other non-numeric keys stay."""
    return df.where(~has_wildcard("key"))


def clip_years(df: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """Keep rows whose year lies in ``lo..hi`` (inclusive), or ``>= lo``."""
    if hi is None:
        return df.where(F.col("year") >= lo)
    _check_range(lo, hi)
    return df.where(F.col("year").between(lo, hi))


def exact_year_series(panel: DataFrame, lo: int, hi: int) -> DataFrame:
    """Series whose set of years is exactly ``lo..hi``: none missing, none outside.

    One row per series with ``n_years``. Wildcard keys must be dropped first by
    the caller when wanted. A series marks its years as bits, 64 to a number, so
    that a task holds a row per series and not one per year.
    """
    _check_range(lo, hi)
    bits = [
        F.bit_or(F.when(F.col("year").between(first, min(first + 63, hi)), F.expr(f"shiftleft(1L, int(year - {first}))"))).alias(f"_from_{first}")
        for first in range(lo, hi + 1, 64)
    ]
    spans = panel.groupBy(*SERIES_KEYS).agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"), *bits)
    n_years = sum((F.bit_count(f"_from_{first}") for first in range(lo, hi + 1, 64)), F.lit(0))
    return spans.where((F.col("_lo") == lo) & (F.col("_hi") == hi) & (n_years == hi - lo + 1)).select(
        *SERIES_KEYS, n_years.cast("int").alias("n_years")
    )


def covering_series(panel: DataFrame, lo: int, hi: int) -> DataFrame:
    """Series that have a row for every year ``lo..hi``; extra years allowed.

    One row per series with its first and last year over the whole panel.
    """
    _check_range(lo, hi)
    in_range = F.when(F.col("year").between(lo, hi), F.col("year"))
    spans = panel.groupBy(*SERIES_KEYS).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(in_range).alias("_covered"),
    )
    return spans.where(F.col("_covered") == hi - lo + 1).select(
        *SERIES_KEYS, "first_year", "last_year"
    )


def lookup_series(df: DataFrame, key: str) -> DataFrame:
    """Rows of one offence key; an unknown key gives an empty result."""
    return df.where(F.col("key") == key)


def series_gaps(panel: DataFrame) -> DataFrame:
    """Years strictly inside each series' span that have no panel row.

    Each year is paired with the next one present, and the years between are
    listed in blocks, so a far-off year never makes one long list.
    """
    order = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    years = panel.select(*SERIES_KEYS, F.col("year").cast("long").alias("_before"), F.lead("year").over(order).cast("long").alias("_after"))
    gaps = years.where("_after - _before > 1")
    blocks = gaps.withColumn("_start", F.explode(F.expr("sequence(_before + 1, _after - 1, 1000L)")))
    years = blocks.select(*SERIES_KEYS, F.explode(F.expr("sequence(_start, least(_start + 999, _after - 1))")).alias("year"))
    return years.withColumn("year", F.col("year").cast("int"))


def year_coverage(panel: DataFrame) -> DataFrame:
    """Per year: distinct series, distinct areas and distinct wildcard series.

    Series are made distinct per year first, so only one distinct aggregate
    (areas) remains and Spark needs no row expansion.
    """
    series_years = panel.select("year", *SERIES_KEYS).distinct()
    return series_years.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_distinct("area_id").alias("n_areas"),
        F.count(F.when(has_wildcard("key"), F.lit(1))).alias("n_wildcard"),
    )


def _median(sorted_values: Column) -> Column:
    """Median of a sorted array; the mean of the middle two if their number is even."""
    n = F.size(sorted_values)
    at = lambda i: F.get(sorted_values, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def implausible_values(panel: DataFrame, measures: list[str], reach: int = 3, fewest: int = 3, times: float = 8.0) -> DataFrame:
    """Values far apart from those of the neighbouring years, one row per measure and panel row.

    The neighbours of a row are those of its series up to ``reach`` years away.
    ``expected`` is their median and ``spread`` the median of their distances
    from it, at least 1. Rows with fewer than ``fewest`` neighbours are not judged.

    One window over the series holds the neighbours of all measures, at most
    two for each year of reach.
    """
    near = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("year").cast("long")).rangeBetween(-reach, reach)
    rows = panel.select(*SERIES_KEYS, "year", *measures, F.collect_list(F.struct("year", *measures)).over(near).alias("_near"))
    others = F.filter("_near", lambda r: r["year"] != F.col("year"))
    judged = rows.withColumn("_near", others).where(F.size("_near") >= fewest)
    per_measure = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.sort_array(F.col(f"_near.{m}").cast("array<double>")).alias("near"))
            for m in measures
        ]
    )
    single = judged.select(*SERIES_KEYS, "year", F.inline(per_measure)).withColumn("expected", _median(F.col("near")))
    distances = F.sort_array(F.transform("near", lambda v: F.abs(v - F.col("expected"))))
    return (
        single.withColumn("spread", F.greatest(_median(distances), F.lit(1.0)))
        .where(F.abs(F.col("value") - F.col("expected")) > times * F.col("spread"))
        .select("measure", *SERIES_KEYS, "year", "value", "expected", "spread")
    )
