"""From delivered files to the row tables that every other job reads, and on to curves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions.cells import decode_cp1252
from yearpanel.operators.trends import trend_curves
from yearpanel.operators.typing import CASES, SUSPECTS
from yearpanel.plans import ingest
from yearpanel.plans.labels import latest_labels
from yearpanel.sources.delimited import CASE_FILE_COLUMNS, SUSPECT_FILE_COLUMNS, read_case_files, read_suspect_files
from yearpanel.sources.snapshots import read_series_lines, write_labels_lines, write_series_lines
from yearpanel.sources.store import fresh_folder, overwrite_table, run_together, table_location
from yearpanel.sources.tables import read_case_rows, read_suspect_rows, read_table, table_path

DELIVERY_COLUMNS = ["area_id", "released_at", "source_file"]


def load_deliveries(spark: SparkSession, folder: str, deliveries: DataFrame, data_dir: str) -> None:
    """Write the files below ``folder`` as tables ``case_rows`` and ``suspect_rows`` of ``data_dir``.

    ``deliveries`` names each file's path in the folder, its area and its
    release time. ``data_dir`` must not hold these tables yet.
    """
    run_together(
        lambda: read_case_files(spark, folder, deliveries).write.parquet(table_path(data_dir, "case_rows")),
        lambda: read_suspect_files(spark, folder, deliveries).write.parquet(table_path(data_dir, "suspect_rows")),
    )


def raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of both tables in one layout: their delivery, and the file's cells by position."""
    label = {"offence": decode_cp1252("offence")}
    cases = F.array(*[label.get(c, F.col(c)) for c in CASE_FILE_COLUMNS])
    suspects = F.array(*SUSPECT_FILE_COLUMNS)
    return (
        read_case_rows(spark, data_dir)
        .select(F.lit(CASES).alias("source"), *DELIVERY_COLUMNS, cases.alias("cells"))
        .unionByName(read_suspect_rows(spark, data_dir).select(F.lit(SUSPECTS).alias("source"), *DELIVERY_COLUMNS, suspects.alias("cells")))
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` below ``folder``; a repeated task writes the same again."""

    def write(rows):
        from pyarrow.fs import FileSystem

        location = "file:///" + folder.removeprefix("file:").lstrip("/") if folder.startswith(("/", "file:")) else folder
        system, root = FileSystem.from_uri(location)
        for row in rows:
            target = f"{root}/{row.path}"
            system.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(target) as out:
                out.write(bytes(row.content))

    files.select("path", "content").foreachPartition(write)


def load_archive(spark: SparkSession, data_dir: str) -> str:
    """Load the archived files of table ``delivered_files``; returns the folder of their row tables."""
    root = fresh_folder(spark, "deliveries")
    folder, loaded = os.path.join(root, "files"), os.path.join(root, "tables")
    files = read_table(spark, data_dir, "delivered_files")
    unpack_files(files, folder)
    load_deliveries(spark, folder, files.select("path", "area_id", "released_at"), loaded)
    return loaded


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all archived files, read back from the tables that loading them wrote."""
    return raw_cells(spark, load_archive(spark, data_dir))


def curves_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """From archived files to peak-scaled curves and their mean, with everything in between saved.

    Writes the quarantine of invalid rows, the unfiltered panel, and JSON
    snapshots of the current labels and of all series. The curves come from the
    reloaded snapshot, so a saved edition gives the same ones at any later time.
    """
    loaded = load_archive(spark, data_dir)
    place = lambda name: table_location(spark, name, scope=data_dir)
    panel, *_ = run_together(
        lambda: overwrite_table(ingest.panel(spark, loaded), place("panel_from_files")),
        lambda: overwrite_table(ingest.quarantine(spark, loaded), place("quarantine_from_files")),
        lambda: write_labels_lines(latest_labels(spark, loaded), fresh_folder(spark, "labels_from_files")),
    )
    snapshot = fresh_folder(spark, "series_from_files")
    write_series_lines(panel, snapshot)
    return trend_curves(read_series_lines(spark, snapshot))
