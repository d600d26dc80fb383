"""Jobs that combine the panel with the register of reporting areas.

The register grows with the data (thousands of areas per unit of scale), so
joins with it are left to Catalyst and adaptive execution: Spark broadcasts it
only when its measured size is under the broadcast threshold and falls back to
a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.operators.balancing import consistent_bands
from yearpanel.operators.suppression import safe_tables
from yearpanel.plans.ingest import panel
from yearpanel.plans.labels import latest_labels
from yearpanel.schemas import ALL_OFFENCES_KEY, BANDS
from yearpanel.sources.tables import read_areas

# Year assumed as the last reported one for areas that still report.
OPEN_END_YEAR = 2021


def case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded cases per 100,000 inhabitants of the reporting area, per panel row."""
    rows = panel(spark, data_dir, measures=["cases"])
    areas = read_areas(spark, data_dir).select("area_id", "population")
    joined = rows.join(areas, "area_id", "left")
    rate = F.try_divide(F.col("cases").cast("double") * 100000.0, F.col("population").cast("double"))
    return joined.select("area_id", "key", "year", "cases", "population", rate.alias("rate_per_100k"))


def state_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's own figures next to the sums of its districts and cities.

    Every panel row is sent twice: as its own area's row and as a child row of
    its parent. One aggregate per (area, key, year) then holds both the state's
    own figures and its children's sums, so the panel is computed once, and
    partial aggregation keeps a state with very many children cheap.
    """
    p = panel(spark, data_dir, measures=["cases", "suspects"])
    parents = read_areas(spark, data_dir).select("area_id", "parent_area_id")
    rows = p.join(parents, "area_id", "left")
    roles = F.array(
        F.struct(F.col("area_id").alias("target"), F.lit(True).alias("own")),
        F.struct(F.col("parent_area_id").alias("target"), F.lit(False).alias("own")),
    )
    sent = rows.select("key", "year", "cases", "suspects", F.explode(roles).alias("_role")).where(
        F.col("_role.target").isNotNull()
    )
    own = F.col("_role.own")
    merged = sent.groupBy(F.col("_role.target").alias("area_id"), "key", "year").agg(
        F.max(F.when(own, F.col("cases"))).alias("state_cases"),
        F.sum(F.when(~own, F.col("cases").cast("bigint"))).alias("child_cases"),
        F.max(F.when(own, F.col("suspects"))).alias("state_suspects"),
        F.sum(F.when(~own, F.col("suspects").cast("bigint"))).alias("child_suspects"),
        F.count_if(~own).alias("n_children"),
        F.max(own).alias("_has_own"),
    )
    return merged.where(F.col("_has_own") & (F.col("n_children") > 0)).select(
        "area_id", "key", "year", "state_cases", "child_cases", "state_suspects", "child_suspects", "n_children"
    )


def area_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered area's year span in the panel against its registered span."""
    spans = panel(spark, data_dir, measures=[]).groupBy("area_id").agg(
        F.min("year").alias("panel_first"),
        F.max("year").alias("panel_last"),
        F.count_distinct("key").alias("n_series"),
    )
    areas = read_areas(spark, data_dir).select("area_id", "first_year", "last_year")
    joined = areas.join(spans, "area_id", "left")
    matches = (F.col("panel_first") == F.col("first_year")) & (
        F.col("panel_last") == F.coalesce(F.col("last_year"), F.lit(OPEN_END_YEAR))
    )
    return joined.select(
        "area_id",
        "first_year",
        "last_year",
        "panel_first",
        "panel_last",
        F.coalesce(F.col("n_series"), F.lit(0)).alias("n_series"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def clearance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recorded cases cleared per area level, key and year, weighted by cases.

    States hold the cases of their districts and cities, so levels stay apart.
    """
    rows = panel(spark, data_dir, measures=["cases", "clearance_rate"]).where("clearance_rate is not null and cases > 0")
    levels = read_areas(spark, data_dir).select("area_id", "level")
    cases = F.col("cases").cast("double")
    weighted = F.sum(F.col("clearance_rate") * cases) / F.sum(cases)
    # Rounding must not carry a mean past the rates it is made of.
    rate = F.least(F.greatest(weighted, F.min("clearance_rate")), F.max("clearance_rate"))
    return rows.join(levels, "area_id", "left").groupBy("level", "key", "year").agg(
        F.sum("cases").alias("cases"), rate.alias("clearance_rate"), F.count("*").alias("n_areas")
    )


def yearly_movers(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The offences whose cases rose most since the year before, per year and level of area.

    Only areas with figures for both years are compared, so a new area makes no
    rise. Cases are summed over areas before offences are ranked; the ranking
    sees one row per offence.
    """
    cases = panel(spark, data_dir, measures=["cases"]).where(~has_wildcard("key") & (F.col("key") != ALL_OFFENCES_KEY))
    series = Window.partitionBy("area_id", "key").orderBy("year")
    pairs = cases.select(
        "area_id", "key", "year", "cases", F.lag("year").over(series).alias("_year"), F.lag("cases").over(series).alias("_before")
    ).where(F.col("_year").cast("long") == F.col("year").cast("long") - 1)
    levels = read_areas(spark, data_dir).select("area_id", "level")
    sums = pairs.join(levels, "area_id", "left").groupBy("level", "year", "key").agg(
        F.sum("_before").alias("cases_before"), F.sum("cases").alias("cases_now")
    )
    rises = sums.withColumn("rise", F.col("cases_now") - F.col("cases_before"))
    ranked = rises.withColumn("rank", F.rank().over(Window.partitionBy("level", "year").orderBy(F.desc("rise"))))
    top = ranked.where((F.col("rank") <= most) & (F.col("rise") > 0))
    labels = latest_labels(spark, data_dir)
    return top.join(labels, "key", "left").select("level", "year", "rank", "key", "label", "cases_before", "cases_now", "rise")


def consistent_age_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age figures of districts and cities, adjusted so that they add up to their state's own."""
    return consistent_bands(panel(spark, data_dir, measures=["suspects", *BANDS]), read_areas(spark, data_dir))


def safe_age_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age tables per state, offence and year in which no small count can be read or worked out."""
    return safe_tables(panel(spark, data_dir, measures=BANDS), read_areas(spark, data_dir))
