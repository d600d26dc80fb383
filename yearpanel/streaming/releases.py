"""Streaming ingest: keep the panel current while deliveries arrive.

Both delivery tables are read as one Structured Streaming source (a union of
the two file streams, each row tagged with its side), so one checkpoint tracks
what has been processed. Every micro-batch is applied with ``foreachBatch``:

1. rows that fail validation are written to the quarantine table, as a part of
   their own per batch id, so a replayed batch replaces its own output;
2. valid rows are added to the two side tables in the same way; reading picks
   the latest release of each cell.

Both steps are idempotent, so a batch that is replayed after a stop or a lost
executor leaves the same tables, and rows may arrive in any order: a late or
revised row replaces a cell only if its release is later. The current state
lives in the side tables rather than in streaming state, so no watermark is
needed and rows for any past year are accepted however late they come.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearpanel.operators import trends as trend_ops
from yearpanel.operators.panel import SERIES_KEYS, latest_cases, latest_suspects
from yearpanel.operators.typing import quarantine_rows, type_cases, type_suspects
from yearpanel.plans.series import TREND_FIRST_YEAR, TREND_LAST_YEAR
from yearpanel.sources import store
from yearpanel.sources.tables import bind_case_rows, bind_suspect_rows, table_path

CASES, SUSPECTS = "cases", "suspects"


@dataclass(frozen=True)
class StreamTables:
    """Where one ingest stream keeps its state and output."""

    checkpoint: str
    cases: str
    suspects: str
    quarantine: str
    curves: str
    deliveries: str


def stream_tables(spark: SparkSession, data_dir: str, name: str) -> StreamTables:
    """Locations for a stream over ``data_dir``: checkpoint and tables in shared folders."""
    root = store.table_location(spark, name, scope=data_dir)
    shared = store.checkpoint_dir(spark)
    if shared:
        digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
        checkpoint = os.path.join(shared, "yearpanel_streams", name, digest)
    else:
        checkpoint = os.path.join(root, "_checkpoint")
    return StreamTables(
        checkpoint=checkpoint,
        cases=os.path.join(root, "cases"),
        suspects=os.path.join(root, "suspects"),
        quarantine=os.path.join(root, "quarantine"),
        curves=os.path.join(root, "curves"),
        deliveries=os.path.join(root, "deliveries"),
    )


def _file_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream over table ``name``: a folder of Parquet files or one file."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def release_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both delivery tables as one stream of (side, case_cells, suspect_cells) rows."""
    cases = bind_case_rows(_file_stream(spark, data_dir, "case_rows", max_files_per_trigger))
    suspects = bind_suspect_rows(_file_stream(spark, data_dir, "suspect_rows", max_files_per_trigger))
    case_cells = F.struct(*cases.columns)
    suspect_cells = F.struct(*suspects.columns)
    case_type = cases.select(case_cells.alias("c")).schema["c"].dataType
    suspect_type = suspects.select(suspect_cells.alias("s")).schema["s"].dataType
    tagged_cases = cases.select(
        F.lit(CASES).alias("side"),
        case_cells.alias("case_cells"),
        F.lit(None).cast(suspect_type).alias("suspect_cells"),
    )
    tagged_suspects = suspects.select(
        F.lit(SUSPECTS).alias("side"),
        F.lit(None).cast(case_type).alias("case_cells"),
        suspect_cells.alias("suspect_cells"),
    )
    return tagged_cases.unionByName(tagged_suspects)


def split_sides(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw cases rows and suspects rows of a micro-batch."""
    cases = batch.where(F.col("side") == CASES).select("case_cells.*")
    suspects = batch.where(F.col("side") == SUSPECTS).select("suspect_cells.*")
    return cases, suspects


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, tables: StreamTables, with_changes: bool = False
) -> DataFrame | None:
    """Quarantine and upsert one micro-batch.

    Each step reads the delivered files again, only the columns and the side
    that it needs: held in memory, a batch takes many times the room of its files.

    With ``with_changes`` the distinct series that received valid rows are
    returned (checkpointed, since they are read several times).
    """
    case_raw, suspect_raw = split_sides(batch)
    bad = quarantine_rows(case_raw, suspect_raw).withColumn("batch_id", F.lit(batch_id).cast("long"))
    store.write_part(bad, tables.quarantine, f"batch-{batch_id}")
    new_cases = store.add_latest(spark, type_cases(case_raw), tables.cases, latest_cases, f"batch-{batch_id}")
    new_suspects = store.add_latest(spark, type_suspects(suspect_raw), tables.suspects, latest_suspects, f"batch-{batch_id}")
    if not with_changes:
        return None
    changed = new_cases.select(*SERIES_KEYS).unionByName(new_suspects.select(*SERIES_KEYS)).distinct()
    return changed.checkpoint(eager=True)


def _side_schemas(spark: SparkSession, data_dir: str):
    cases = type_cases(bind_case_rows(spark.read.parquet(table_path(data_dir, "case_rows"))))
    suspects = type_suspects(bind_suspect_rows(spark.read.parquet(table_path(data_dir, "suspect_rows"))))
    return cases.schema, suspects.schema


def panel_of(spark: SparkSession, data_dir: str, tables: StreamTables) -> DataFrame:
    """The panel as the side tables hold it now."""
    case_schema, suspect_schema = _side_schemas(spark, data_dir)
    return store.panel_from_sides(
        latest_cases(store.read_table(spark, tables.cases, case_schema)),
        latest_suspects(store.read_table(spark, tables.suspects, suspect_schema)),
    )


def _start(
    spark: SparkSession,
    data_dir: str,
    tables: StreamTables,
    on_batch,
    max_files_per_trigger: int | None,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        release_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_stream(spark: SparkSession, data_dir: str, tables: StreamTables, on_batch, max_files_per_trigger: int | None) -> None:
    """Apply ``on_batch`` to every delivery not yet seen, then return."""
    _start(spark, data_dir, tables, on_batch, max_files_per_trigger, None).awaitTermination()


def start_ingest_stream(
    spark: SparkSession, data_dir: str, interval: str = "1 minute", max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the ingest stream as a long-running query checking for new files every ``interval``.

    Same batches, tables and checkpoint as ``stream_ingest_releases``; the
    caller stops it with ``query.stop()`` and reads the panel with
    ``panel_of``.
    """
    tables = stream_tables(spark, data_dir, "stream_panel")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, tables)

    return _start(spark, data_dir, tables, on_batch, max_files_per_trigger, interval)


def stream_ingest_releases(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery not yet seen, then return the current panel.

    Runs the stream until all available input is processed (a restart resumes
    from the checkpoint and skips what was already applied).
    """
    tables = stream_tables(spark, data_dir, "stream_panel")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, tables)

    run_stream(spark, data_dir, tables, on_batch, max_files_per_trigger)
    return panel_of(spark, data_dir, tables)


CURVES = "area_id bigint, key string, year int, value double, batch_id bigint"


def latest_curves(curves: DataFrame) -> DataFrame:
    """Of each series, the rows of the last batch that changed it.

    A batch that is applied again after its part was merged stands in the table
    twice, with the same rows.
    """
    newest = F.max("batch_id").over(Window.partitionBy(*SERIES_KEYS))
    last = curves.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest")
    return last.dropDuplicates([*SERIES_KEYS, "year"])


def refresh_curves(spark: SparkSession, data_dir: str, tables: StreamTables, changed: DataFrame, batch_id: int) -> None:
    """Add the curves of the changed series to the curves table, in place of their earlier ones.

    A series that does not cover the trend range gets one row without a year,
    which takes the place of a curve it may have had.
    """
    panel = panel_of(spark, data_dir, tables).join(changed, SERIES_KEYS, "left_semi")
    fresh = trend_ops.peak_scaled(panel, "suspects", TREND_FIRST_YEAR, TREND_LAST_YEAR)
    rows = changed.join(fresh, SERIES_KEYS, "left").withColumn("batch_id", F.lit(batch_id).cast("long"))
    store.upsert_latest(
        spark, rows.select("area_id", "key", "year", "value", "batch_id"), tables.curves, latest_curves, f"batch-{batch_id}"
    )


def stream_trend_curves(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the peak-scaled suspect curves and their mean current while releases stream in.

    Each micro-batch upserts the panel sides, then recomputes only the curves
    of series that received rows; the mean curve is read from the curves
    table (a small per-year aggregate).
    """
    tables = stream_tables(spark, data_dir, "stream_curves")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = apply_batch(spark, batch, batch_id, tables, with_changes=True)
        refresh_curves(spark, data_dir, tables, changed, batch_id)

    run_stream(spark, data_dir, tables, on_batch, max_files_per_trigger)
    curves = latest_curves(store.read_table(spark, tables.curves, CURVES)).where("year is not null").drop("batch_id")
    return trend_ops.with_mean_curve(curves, TREND_FIRST_YEAR, TREND_LAST_YEAR)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rows that the ingest stream set aside, each with its micro-batch."""
    stream_ingest_releases(spark, data_dir)
    return store.read_table(spark, stream_tables(spark, data_dir, "stream_panel").quarantine)
