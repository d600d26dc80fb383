"""Trend jobs: peak-scaled curves, their mean and everything drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.operators import similar
from yearpanel.operators import trends as trend_ops
from yearpanel.plans.ingest import panel
from yearpanel.plans.series import TREND_FIRST_YEAR, TREND_LAST_YEAR
from yearpanel.schemas import ALL_OFFENCES_KEY, BANDS, TREND_MEASURES
from yearpanel.sources.tables import read_areas

LO, HI = TREND_FIRST_YEAR, TREND_LAST_YEAR


def suspect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-scaled suspect curves of the covering series, without the mean."""
    return trend_ops.peak_scaled(panel(spark, data_dir, measures=["suspects"]), "suspects", LO, HI)


def trend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each covering suspects series scaled to its own 2005-2017 peak, plus the yearly mean."""
    return trend_ops.with_mean_curve(suspect_curves(spark, data_dir), LO, HI)


def trend_curves_for_range(
    spark: SparkSession, data_dir: str, measure: str = "clearance_rate", lo: int = 1988, hi: int = 1997
) -> DataFrame:
    """Peak-scaled curves and their yearly mean for any measure and range of years."""
    return trend_ops.trend_curves(panel(spark, data_dir, measures=[measure]), measure, lo, hi)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve aligned year and value arrays; the mean curve is one more row."""
    return trend_ops.curve_arrays(trend_curves(spark, data_dir), ["area_id", "key"])


def wide_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per curve (and the mean) with one column per year."""
    return trend_ops.wide_curves(trend_curves(spark, data_dir), LO, HI, ["area_id", "key"])


def measure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak-scaled trend and mean for cases, attempts, suspects and each band.

    One window over the series computes the year coverage and all 18 peaks
    at once. The means are taken of those wide rows, and both are unpivoted last,
    so sorts and sums see each panel row once instead of once per measure.
    """
    p = panel(spark, data_dir)
    clipped = p.where(~F.col("key").contains("*") & F.col("year").between(LO, HI))
    w = Window.partitionBy("area_id", "key")
    scored = clipped.select(
        "area_id",
        "key",
        "year",
        F.size(F.collect_set("year").over(w)).alias("_covered"),
        *[
            F.try_divide(F.col(m).cast("double"), F.max(m).over(w).cast("double")).alias(m)
            for m in TREND_MEASURES
        ],
    ).where(F.col("_covered") == HI - LO + 1)
    means = trend_ops.yearly_means(scored, TREND_MEASURES, LO, HI).unpivot(["year"], TREND_MEASURES, "measure", "value")
    curves = scored.unpivot(["area_id", "key", "year"], TREND_MEASURES, "measure", "value")
    return trend_ops.means_first(means, curves.select("measure", "area_id", "key", "year", "value"))


def mean_curve_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the defined curve values per area and year, with counts."""
    curves = suspect_curves(spark, data_dir)
    return curves.groupBy("area_id", "year").agg(
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).alias("n_series"),
        F.count("value").alias("n_defined"),
    )


def trend_curves_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean curve per area level (state, district, city); unknown areas get NULL."""
    curves = suspect_curves(spark, data_dir)
    areas = read_areas(spark, data_dir).select("area_id", "level")
    leveled = curves.join(areas, "area_id", "left")
    return leveled.groupBy("level", "year").agg(
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).alias("n_series"),
    )


def peak_year_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest year in which each covering series reaches its 2005-2017 peak."""
    return trend_ops.peak_year(panel(spark, data_dir, measures=["suspects"]), "suspects", LO, HI)


def series_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope per year of each peak-scaled curve."""
    return trend_ops.curve_slopes(suspect_curves(spark, data_dir))


def approx_yearly_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the defined curve values per year, rank error < n/accuracy.

    A mergeable quantile sketch per year: partial sketches are combined after
    the shuffle, so no year's values are ever gathered in one place.
    """
    curves = suspect_curves(spark, data_dir).where(F.col("value").isNotNull())
    return curves.groupBy("year").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
        F.count(F.lit(1)).alias("n_values"),
    )


def approx_series_count(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct series and distinct keys in the panel.

    Uses mergeable HLL sketches with 2^lg_k buckets (relative standard error
    about 0.8% at lg_k=14, so within 2% with over 95% probability). Each task
    builds a compact sketch; only sketches cross the shuffle.
    """
    p = panel(spark, data_dir, measures=[])
    series_id = F.xxhash64("area_id", "key")
    return p.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(series_id, lg_k)).alias("series_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).alias("keys_estimate"),
    )


def age_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age structure of all suspects per year from the all-offences rows."""
    rows = panel(spark, data_dir, measures=["suspects", *BANDS]).where(F.col("key") == ALL_OFFENCES_KEY)
    totals = rows.groupBy("year").agg(
        F.sum("suspects").alias("_total"),
        *[F.sum(b).alias(b) for b in BANDS],
    )
    long = totals.unpivot(["year", "_total"], BANDS, "band", "band_suspects")
    return long.select(
        "year",
        "band",
        F.col("band_suspects").cast("bigint").alias("band_suspects"),
        F.try_divide(F.col("band_suspects").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series the three others, of any area and offence, whose 2005-2017 curves are closest to its own."""
    return similar.similar_series(suspect_curves(spark, data_dir), k=3)


def curve_shape_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group the 2005-2017 curves into ``k`` typical shapes with k-means.

    Each defined curve becomes a 13-value vector; Spark ML's distributed
    k-means finds the shapes. Curves without a defined value (all-zero series)
    get shape -1. Output: the series, its shape and its distance to the shape's
    centre.
    """
    wide = trend_ops.wide_curves(suspect_curves(spark, data_dir), LO, HI, ["area_id", "key"])
    return trend_ops.curve_shapes(wide, ["area_id", "key"], [f"y{y}" for y in range(LO, HI + 1)], k, seed)
