"""Export jobs: publish the exactly complete series, and write panel snapshots.

The complete series go either to Parquet tables under the output folder, or to
a database whose address and credentials the caller sets in the session
(``spark.yearpanel.jdbc.url``, ``.user``, ``.password``, ``.driver``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearpanel.functions.cells import has_wildcard
from yearpanel.operators.panel import sort_panel
from yearpanel.plans.ingest import panel, typed_cases
from yearpanel.plans.labels import latest_labels_of
from yearpanel.plans.series import EXPORT_FIRST_YEAR, EXPORT_LAST_YEAR
from yearpanel.schemas import PANEL_COLUMNS
from yearpanel.sources import jdbc, store
from yearpanel.sources.snapshots import KEYED, LABELS, SERIES, nest_series

JDBC_PREFIX = "spark.yearpanel.jdbc."


def jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """(url, properties) of the database that the session names."""
    url = spark.conf.get(JDBC_PREFIX + "url", None)
    if not url:
        raise RuntimeError(f"no database: set {JDBC_PREFIX}url, or export to Parquet tables")
    set_here = {name: spark.conf.get(JDBC_PREFIX + name, None) for name in ("user", "password", "driver")}
    return url, {name: value for name, value in set_here.items() if value}


def complete_series_rows(panel_df: DataFrame) -> DataFrame:
    """All panel rows of the exactly complete series (1993-2021), 29 per series.

    One window over each series tests its years, so the panel is read once.
    """
    w = Window.partitionBy("area_id", "key")
    n_years = EXPORT_LAST_YEAR - EXPORT_FIRST_YEAR + 1
    tested = panel_df.where(~has_wildcard("key")).select(
        *PANEL_COLUMNS,
        F.min("year").over(w).alias("_first"),
        F.max("year").over(w).alias("_last"),
        F.size(F.collect_set("year").over(w)).alias("_years"),
    )
    exact = (
        (F.col("_first") == EXPORT_FIRST_YEAR) & (F.col("_last") == EXPORT_LAST_YEAR) & (F.col("_years") == n_years)
    )
    return tested.where(exact).select(*PANEL_COLUMNS)


def export_complete_series(spark: SparkSession, data_dir: str, table: str = "complete_series") -> DataFrame:
    """Replace the content of one Parquet table with the complete series; return the rows written."""
    return store.overwrite_table(complete_series_rows(panel(spark, data_dir)), store.table_location(spark, table))


def export_complete_series_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each key's complete series as a Parquet table of its own, named after the key.

    The tables are the key folders of one dataset, written in a single job;
    folders of keys not in this run are left as they are. Returns the rows
    written, with their key.
    """
    location = store.table_location(spark, "complete_series_by_key")
    # Range partitioning keeps small keys together and splits a key with very
    # many series (the all-offences key) over several tasks and files. Its
    # sampling pass reads the checkpoint instead of recomputing the panel.
    rows = complete_series_rows(panel(spark, data_dir)).checkpoint(eager=True)
    (
        rows.repartitionByRange("key", "area_id", "year")
        .sortWithinPartitions("key", "area_id", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("key")
        .parquet(location)
    )
    return rows


def export_complete_series_to_database(spark: SparkSession, data_dir: str, table: str = "complete_series") -> DataFrame:
    """Replace one database table by the complete series in a single step; return the rows written."""
    url, properties = jdbc_target(spark)
    rows = store.overwrite_table(complete_series_rows(panel(spark, data_dir)), store.table_location(spark, table))
    longest = rows.agg(F.max(F.length("key"))).first()[0]
    jdbc.publish({table: rows}, url, properties, column_types=f"key VARCHAR({max(longest or 1, 64)})")
    return rows


def export_complete_series_per_key_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a database table per key by that key's complete series, all in a single step.

    Tables have the other panel columns, sorted by year and area. Those of keys
    without complete series stay as they are. Only the keys, a fixed
    catalogue, reach the driver. Returns the rows written, with their key.
    """
    url, properties = jdbc_target(spark)
    folder = store.fresh_folder(spark, "complete_series_by_key")
    rows = complete_series_rows(panel(spark, data_dir))
    # Each table's write then reads the files of its key alone.
    rows.withColumn("_key", F.col("key")).write.partitionBy("_key").parquet(folder)
    written = spark.read.schema(rows.schema.add("_key", "string")).parquet(folder)
    keys = sorted(r.key for r in written.select("key").distinct().collect())
    frames = {key: sort_panel(written.where(F.col("_key") == key), "year").drop("key", "_key") for key in keys}
    jdbc.publish(frames, url, properties)
    return written.drop("_key")


def snapshot_documents(panel_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keyed snapshot documents per area: one series document and one label document.

    A document gathers one area's series, whose size is bounded by the offence
    catalogue times the years, not by the data volume. Both documents of an
    area come out of one aggregate, so the panel is computed once.
    """
    series = nest_series(panel_df, ["area_id", "key"]).join(labels.select("key", "label"), "key", "left")
    per_area = series.groupBy("area_id").agg(
        F.to_json(
            F.map_from_entries(F.collect_list(F.struct("key", "series"))), {"ignoreNullFields": "false"}
        ).alias("_series_body"),
        F.to_json(
            F.map_from_entries(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("key", "label"))))
        ).alias("_label_body"),
    )
    docs = F.array(
        F.struct(
            (F.col("area_id") * 2).alias("doc_id"), F.lit(SERIES).alias("kind"), F.col("_series_body").alias("body")
        ),
        F.struct(
            (F.col("area_id") * 2 + 1).alias("doc_id"), F.lit(LABELS).alias("kind"), F.col("_label_body").alias("body")
        ),
    )
    written_at = F.current_timestamp().cast("timestamp_ntz").alias("written_at")
    return per_area.select("area_id", F.explode(docs).alias("_doc")).select(
        F.col("_doc.doc_id").alias("doc_id"),
        "area_id",
        F.col("_doc.kind").alias("kind"),
        F.lit(KEYED).alias("layout"),
        written_at,
        F.col("_doc.body").alias("body"),
    )


def export_panel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current panel and labels as keyed snapshot documents; return them.

    The output has the layout of the ``panel_snapshots`` table, so the snapshot
    import jobs read it back.
    """
    docs = snapshot_documents(panel(spark, data_dir), latest_labels_of(typed_cases(spark, data_dir)))
    return store.overwrite_table(docs, store.table_location(spark, "panel_snapshots", scope=data_dir))
