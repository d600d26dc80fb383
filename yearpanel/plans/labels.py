"""Label jobs: the current label of each key and how labels vary over time."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from yearpanel.functions.cells import collapse_spaces
from yearpanel.plans.ingest import panel, typed_cases
from yearpanel.plans.series import complete_series_of


def latest_labels_of(cases: DataFrame) -> DataFrame:
    """Each key's label from its latest year; ties go to the greatest text.

    A NULL label loses to any text of the same year. Each label's latest year is
    found first, in a hash aggregate; the maximum, which sorts its rows, then
    sees the few labels of each key only. Distinct rows would not do instead:
    Spark leaves them out below a maximum and sorts every row.
    """
    latest = cases.groupBy("key", "label").agg(F.max("year").alias("year"))
    best = F.max(F.struct(F.col("year"), F.col("label")))
    return latest.groupBy("key").agg(best.alias("_best")).select("key", F.col("_best.label").alias("label"))


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current label of every key in the cases data, before any join or filter."""
    return latest_labels_of(typed_cases(spark, data_dir))


def label_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (key, label text) with the years it was used and how often."""
    cases = typed_cases(spark, data_dir).where(F.col("label").isNotNull())
    return cases.groupBy("key", "label").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# The normalisation runs in Python workers; ship this module's functions by
# value so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def fold_label(c) -> F.Column:
    """Label folded for comparison: trimmed, spaces collapsed, lower case, NFC."""
    return _nfc(collapse_spaces(c))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, year) pairs that carry more than one label text.

    Labels are made distinct per (key, year) first, so the window holds only the
    handful of spellings of one key and year. Only the conflicting labels go
    through the Python Unicode normalisation.
    """
    labels = (
        typed_cases(spark, data_dir)
        .where(F.col("label").isNotNull())
        .select("key", "year", "label")
        .distinct()
    )
    w = Window.partitionBy("key", "year")
    conflicting = labels.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
    folded = conflicting.select("key", "year", fold_label("label").alias("_folded"))
    return folded.groupBy("key", "year").agg(
        F.count(F.lit(1)).cast("int").alias("n_labels"),
        F.count_distinct("_folded").cast("int").alias("n_labels_folded"),
    )


def label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly complete series with the current label of their key, sorted by key."""
    series = complete_series_of(panel(spark, data_dir, measures=[])).select("area_id", "key")
    labels = latest_labels(spark, data_dir)
    return series.join(labels, "key", "left").select("area_id", "key", "label").orderBy("key", "area_id")
