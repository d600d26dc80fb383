"""Snapshot jobs: check exported JSON documents, import them, and trend from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators import trends as trend_ops
from yearpanel.plans.labels import latest_labels
from yearpanel.plans.series import TREND_FIRST_YEAR, TREND_LAST_YEAR
from yearpanel.sources import snapshots as snap
from yearpanel.sources import store
from yearpanel.sources.tables import LINE_LABEL_SNAPSHOTS, PANEL_SNAPSHOTS, read_panel_snapshots, read_table

SNAPSHOT_KEYS = ["doc_id", "key"]


def quarantine_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write the documents of ``table`` that fail to decode to the quarantine table; return them.

    They replace what an earlier run set aside from the same table.
    """
    bad = snap.invalid_documents(read_table(spark, data_dir, table))
    return store.write_part(bad, store.table_location(spark, "snapshot_quarantine", scope=data_dir), table)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that fails to decode, with its content and the first reason."""
    keyed, lines = store.run_together(
        lambda: quarantine_documents(spark, data_dir, PANEL_SNAPSHOTS),
        lambda: quarantine_documents(spark, data_dir, LINE_LABEL_SNAPSHOTS),
    )
    return keyed.unionByName(lines)


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot document with whether it decodes under the export layout."""
    return snap.validate_snapshots(read_panel_snapshots(spark, data_dir))


def import_label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionaries of valid keyed documents as (doc_id, area_id, key, label) rows.

    Documents that fail to decode are written to the quarantine table first.
    """
    docs = read_panel_snapshots(spark, data_dir)
    quarantine_documents(spark, data_dir, PANEL_SNAPSHOTS)
    return snap.import_labels(docs)


def import_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionaries of valid one-object-per-line documents as (doc_id, area_id, key, label) rows.

    Documents that fail to decode are written to the quarantine table first.
    """
    quarantine_documents(spark, data_dir, LINE_LABEL_SNAPSHOTS)
    return snap.import_label_lines(read_table(spark, data_dir, LINE_LABEL_SNAPSHOTS))


def import_series_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of valid keyed series documents as flat panel rows.

    Documents that fail to decode are written to the quarantine table first.
    """
    docs = read_panel_snapshots(spark, data_dir)
    quarantine_documents(spark, data_dir, PANEL_SNAPSHOTS)
    return snap.import_series(docs)


def trend_curves_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-scaled suspect curves and their mean from exported series documents.

    A series is (doc_id, key). Label documents are decoded alongside and broken
    documents of either kind are quarantined and skipped.
    """
    docs = read_panel_snapshots(spark, data_dir)
    quarantine_documents(spark, data_dir, PANEL_SNAPSHOTS)
    rows = snap.import_series(docs)
    curves = trend_ops.peak_scaled(
        rows, "suspects", TREND_FIRST_YEAR, TREND_LAST_YEAR, series_keys=SNAPSHOT_KEYS
    )
    return trend_ops.with_mean_curve(curves, TREND_FIRST_YEAR, TREND_LAST_YEAR, series_keys=SNAPSHOT_KEYS)


def snapshot_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot labels that differ from the current label of their key (exact text)."""
    imported = snap.import_labels(read_panel_snapshots(spark, data_dir))
    current = latest_labels(spark, data_dir).withColumnRenamed("label", "current_label")
    joined = imported.join(current, "key")
    return joined.where(~F.col("label").eqNullSafe(F.col("current_label"))).select(
        "doc_id", "key", F.col("label").alias("snapshot_label"), "current_label"
    )


def _newest_series(docs: DataFrame) -> DataFrame:
    """Rows (area_id, key, observations) of each area's newest document of series, of either layout.

    Documents are chosen by their date alone, before their content moves.
    """
    newest = docs.groupBy("area_id").agg(F.max_by("doc_id", F.struct("written_at", "doc_id")).alias("doc_id"))
    chosen = docs.join(newest.select("doc_id"), "doc_id", "left_semi")
    keyed = chosen.where(F.col("layout") == snap.KEYED).select(
        "area_id", F.explode(F.from_json("body", snap.SERIES_DOCUMENT_SCHEMA)).alias("key", "series"), F.lit(0).alias("_line")
    )
    lines = chosen.where(F.col("layout") == snap.LINES).select("area_id", F.posexplode(snap.document_lines("body")).alias("_line", "_text"))
    member = F.from_json("_text", snap.SERIES_LINE_SCHEMA)
    rows = keyed.unionByName(lines.select("area_id", member.alias("_m"), "_line").select("area_id", "_m.key", "_m.series", "_line"))
    return rows.groupBy("area_id", "key").agg(F.max_by("series", "_line").alias("series"))


def _newest_labels(docs: DataFrame) -> DataFrame:
    """The label of each key in the newest document of labels that has it, of any area and layout."""
    age = ["written_at", "doc_id"]
    keyed = docs.where(F.col("layout") == snap.KEYED).select(
        *age, F.explode(F.from_json("body", snap.LABEL_DOCUMENT_SCHEMA)).alias("key", "label"), F.lit(0).alias("_line")
    )
    lines = docs.where(F.col("layout") == snap.LINES).select(*age, F.posexplode(snap.document_lines("body")).alias("_line", "_text"))
    member = F.from_json("_text", snap.LABEL_LINE_SCHEMA)
    rows = keyed.unionByName(lines.select(*age, member.alias("_m"), "_line").select(*age, "_m.key", "_m.label", "_line"))
    return rows.groupBy("key").agg(F.max_by("label", F.struct(*age, "_line")).alias("label"))


def restore_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with its labels from exported snapshots alone, the newest valid ones of either layout.

    Writes the panel and the labels as tables, and the documents that fail to
    decode to the quarantine table. A key on several lines counts as its last
    line says, and a year repeated in a series as its last observation.
    """
    snapshot_quarantine(spark, data_dir)
    columns = ["doc_id", "area_id", "kind", "layout", "written_at", "body"]
    docs = read_panel_snapshots(spark, data_dir).select(*columns).unionByName(read_table(spark, data_dir, LINE_LABEL_SNAPSHOTS).select(*columns))
    valid = docs.where(snap.document_check().getField("valid"))
    observations = _newest_series(valid.where(F.col("kind") == snap.SERIES)).select("area_id", "key", F.posexplode("series").alias("_at", "_o"))
    # Observations of one series only: each group is a single year of it.
    last = observations.groupBy("area_id", "key", "_o.year").agg(F.max_by("_o", "_at").alias("_o"))
    panel, labels = store.run_together(
        lambda: store.overwrite_table(
            last.select("area_id", "key", *snap.observation_columns("_o")), store.table_location(spark, "restored_panel", scope=data_dir)
        ),
        lambda: store.overwrite_table(
            _newest_labels(valid.where(F.col("kind") == snap.LABELS)), store.table_location(spark, "restored_labels", scope=data_dir)
        ),
    )
    return panel.join(labels, "key", "left").select("area_id", "key", "label", *panel.columns[2:])
