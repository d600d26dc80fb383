"""Peak-scaled trend curves and their yearly mean.

A curve is one series' measure divided by the greatest value of that series
inside the year range, so every defined curve peaks at exactly 1.0. The mean
curve averages the defined values of all curves per year.

Plan shape: one shuffle on the series, where a single window computes the year
coverage and the peak together; the yearly means read the same shuffle again
and shuffle only their sums per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.schemas import MEAN_CURVE_KEY

SERIES_KEYS = ["area_id", "key"]


def year_spine(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """One row per year ``lo..hi``; its size is the range length, not the data."""
    if lo > hi:
        raise ValueError(f"empty year range {lo}..{hi}")
    return spark.range(lo, hi + 1, numPartitions=1).select(F.col("id").cast("int").alias("year"))


def peak_scaled(
    df: DataFrame,
    measure: str,
    lo: int,
    hi: int,
    series_keys: list[str] | None = None,
) -> DataFrame:
    """Curves of the series that cover every year ``lo..hi``, scaled to their peak.

    Wildcard keys are dropped, rows are clipped to the range before the coverage
    test (the two commute, and clipping first lets the coverage count and the
    peak share one window). ``value`` is NULL where the peak is 0. Repeated
    years of a series stay repeated.
    """
    keys = series_keys or SERIES_KEYS
    if lo > hi:
        raise ValueError(f"empty year range {lo}..{hi}")
    clipped = df.where(~has_wildcard("key") & F.col("year").between(lo, hi)).select(
        *keys, "year", F.col(measure).alias("_m")
    )
    w = Window.partitionBy(*keys)
    scored = clipped.select(
        *keys,
        "year",
        "_m",
        F.size(F.collect_set("year").over(w)).alias("_covered"),
        F.max("_m").over(w).alias("_peak"),
    )
    return scored.where(F.col("_covered") == hi - lo + 1).select(
        *keys,
        "year",
        F.try_divide(F.col("_m").cast("double"), F.col("_peak").cast("double")).alias("value"),
    )


def yearly_means(curves: DataFrame, values: list[str], lo: int, hi: int) -> DataFrame:
    """Per year of the range, the mean of the defined ``values``; NULL where none is."""
    # A row without values for each year makes sure that every year has a mean.
    spine = year_spine(curves.sparkSession, lo, hi).select("year", *[F.lit(None).cast("double").alias(v) for v in values])
    return spine.unionByName(curves.select("year", *values)).groupBy("year").agg(*[F.avg(v).alias(v) for v in values])


def with_mean_curve(curves: DataFrame, lo: int, hi: int, series_keys: list[str] | None = None) -> DataFrame:
    """Series rows flagged ``is_mean`` false plus the mean curve named ``averages``.

    The mean row has NULL in the first series column and the mean key in
    ``key``; every year of the range gets one, NULL when no value is defined.
    """
    keys = series_keys or SERIES_KEYS
    return means_first(yearly_means(curves, ["value"], lo, hi), curves.select(*keys, "year", "value"))


def means_first(means: DataFrame, curves: DataFrame) -> DataFrame:
    """One table of ``means`` and the ``curves`` that they were taken of.

    Both come from the same shuffle on the series, and only sums per year are
    shuffled besides. Spark sees that while the plans of both are alike below
    it. It keeps the column names of a union's first side all the way down,
    so the means, which have other columns anyway, have to be that side.
    """
    own = {"key": F.lit(MEAN_CURVE_KEY)} | {c: F.col(c) for c in means.columns}
    columns = [own.get(c, F.lit(None).cast(curves.schema[c].dataType)).alias(c) for c in curves.columns]
    return means.select(*columns, F.lit(True).alias("is_mean")).unionByName(curves.withColumn("is_mean", F.lit(False)))


def trend_curves(panel: DataFrame, measure: str = "suspects", lo: int = 2005, hi: int = 2017) -> DataFrame:
    """Peak-scaled curves of the covering series of ``measure`` plus their mean."""
    return with_mean_curve(peak_scaled(panel, measure, lo, hi), lo, hi)


def curve_arrays(curves: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aligned ``years`` and ``values`` arrays per curve, years ascending.

    Each curve holds one entry per year of the range, so the collected arrays
    are bounded by the range length.
    """
    nested = curves.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("year", "value"))).alias("_points")
    )
    return nested.select(
        *group_keys,
        F.col("_points.year").alias("years"),
        F.col("_points.value").alias("values"),
    )


def wide_curves(curves: DataFrame, lo: int, hi: int, group_keys: list[str]) -> DataFrame:
    """One row per curve with a column ``y<year>`` per year of the range."""
    years = list(range(lo, hi + 1))
    return (
        curves.groupBy(*group_keys)
        .pivot("year", years)
        .agg(F.first("value"))
        .select(*group_keys, *[F.col(str(y)).alias(f"y{y}") for y in years])
    )


def peak_year(df: DataFrame, measure: str, lo: int, hi: int) -> DataFrame:
    """Per covering series: the greatest measure in range and its earliest year."""
    clipped = df.where(~has_wildcard("key") & F.col("year").between(lo, hi))
    # Value and year in one number, the earlier year being greater: a maximum that needs no sorted rows.
    span = hi - lo + 1
    best = F.max(F.col(measure).cast("long") * span + (hi - F.col("year")))
    per_series = clipped.groupBy(*SERIES_KEYS).agg(F.count_distinct("year").alias("_covered"), best.alias("_best"))
    return per_series.where(F.col("_covered") == span).select(
        *SERIES_KEYS,
        (hi - F.pmod("_best", F.lit(span))).cast("int").alias("peak_year"),
        F.floor((F.col("_best") - F.pmod("_best", F.lit(span))) / span).cast("int").alias(f"peak_{measure}"),
    )


def curve_slopes(curves: DataFrame) -> DataFrame:
    """Ordinary least-squares slope of value against year per series.

    NULL values are skipped; the slope is NULL with fewer than two defined
    points. A plain partial-then-final aggregate on the series.
    """
    return curves.groupBy(*SERIES_KEYS).agg(
        F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope"),
        F.count("value").cast("int").alias("n_points"),
    )


def curve_shapes(wide: DataFrame, keys: list[str], value_columns: list[str], k: int, seed: int = 7) -> DataFrame:
    """Assign each curve (one row, one column per year) to one of ``k`` shapes.

    Spark ML's k-means runs on the executors over the defined curves; curves
    whose first value is undefined (all-zero series) get shape -1 and no
    distance. Only the ``k`` centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = wide.sparkSession
    defined = F.col(value_columns[0]).isNotNull()
    vectors = wide.select(
        *keys, defined.alias("_defined"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in value_columns]
    )
    # k-means passes over the vectors once per iteration, so keep them cached.
    if vectors.where("_defined").isEmpty():
        return wide.select(*keys, F.lit(-1).alias("shape"), F.lit(None).cast("double").alias("distance"))
    features = VectorAssembler(inputCols=value_columns, outputCol="features").transform(vectors).persist()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_nearest").fit(
        features.where(F.col("_defined"))
    )
    # One row per shape (k rows).
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        "_nearest int, centre array<double>",
    )
    assigned = model.transform(features).select(
        *keys, "_defined", "_nearest", vector_to_array("features").alias("_v")
    )
    with_centre = assigned.join(F.broadcast(centres), "_nearest")
    distance = F.sqrt(
        F.aggregate(F.zip_with("_v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    return with_centre.select(
        *keys,
        F.when(F.col("_defined"), F.col("_nearest")).otherwise(F.lit(-1)).alias("shape"),
        F.when(F.col("_defined"), distance).alias("distance"),
    )
