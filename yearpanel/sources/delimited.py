"""Readers for the delivered ``;``-separated files in their two encodings.

Cases files are windows-1252, suspects files UTF-8; both have a header line
and are bound by position. A file does not say which area delivered it or when
it was published, so the caller supplies a register of deliveries: ``path`` (of
the file inside the folder), ``area_id`` and ``released_at``. The result has
the layout of the ``case_rows`` and ``suspect_rows`` tables, so every job runs
on it unchanged.

Lines end in LF or CRLF, and nothing else ends one. Spark's CSV source would
also split at a lone CR and drop lines of blanks, so each file is read whole,
split into lines, and only the lines are parsed as CSV. A file holds one area's
figures, at most a line per offence key and year, so it fits in a task however
many files there are.

Spark only decodes a fixed set of charsets without extra settings, so
windows-1252 files are read as ISO-8859-1 (one code point per byte) and the
label cells are turned back into their exact bytes; the cases typing decodes
those bytes as windows-1252.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.functions.cells import decode_cp1252
from yearpanel.schemas import CASE_RAW_COLUMNS, SUSPECT_RAW_COLUMNS

# Positions held by the file itself; the rest describe the delivery.
CASE_FILE_COLUMNS = CASE_RAW_COLUMNS[:11]
SUSPECT_FILE_COLUMNS = SUSPECT_RAW_COLUMNS[:28]


def _read(spark: SparkSession, folder: str, files: str, columns: list[str], encoding: str) -> DataFrame:
    """All lines but the first of the matching files below ``folder``, with the path of their file in it.

    Missing and empty cells are null, quoted or not; cells beyond ``columns``
    are dropped, and so are empty lines.
    """
    whole = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=files).load(folder)
    text = F.make_valid_utf8(F.col("content").cast("string")) if encoding == "UTF-8" else F.decode("content", encoding)
    lines = whole.select(F.posexplode(F.split(text, "\n")).alias("_at", "_line"), F.col("_metadata.file_path").alias("_path"))
    line = F.regexp_replace("_line", r"\r\z", "")
    cells = F.from_csv(line, ", ".join(f"`{c}` string" for c in columns), {"sep": ";", "escape": '"', "mode": "PERMISSIVE"})
    lines = lines.where((F.col("_at") > 0) & (line != "")).select("_path", cells.alias("_cells"))
    root = re.sub("^file:/+", "/", folder).rstrip("/") + "/"
    # The file path is an encoded address, in which a plus stands for itself.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    inside = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    return lines.select(*[F.nullif(F.col(f"_cells.`{c}`"), F.lit("")).alias(c) for c in columns], inside.alias("source_file"))


def _with_delivery(lines: DataFrame, deliveries: DataFrame, order: list[str]) -> DataFrame:
    register = deliveries.select(F.col("path").alias("source_file"), "area_id", "released_at")
    return lines.join(register, "source_file").select(*order)


def read_case_files(spark: SparkSession, folder: str, deliveries: DataFrame, files: str = "*faelle*.csv") -> DataFrame:
    """Delivered cases files (windows-1252) below ``folder`` as rows shaped like ``case_rows``.

    Files that the register of ``deliveries`` does not name are left out.
    """
    lines = _read(spark, folder, files, CASE_FILE_COLUMNS, "ISO-8859-1")
    as_bytes = {c: F.encode(c, "ISO-8859-1") for c in CASE_FILE_COLUMNS}
    decoded = {c: decode_cp1252(b) for c, b in as_bytes.items() if c != "offence"}
    return _with_delivery(lines.withColumns({**decoded, "offence": as_bytes["offence"]}), deliveries, CASE_RAW_COLUMNS)


def read_suspect_files(
    spark: SparkSession, folder: str, deliveries: DataFrame, files: str = "*tatverdaechtige*.csv"
) -> DataFrame:
    """Delivered suspects files (UTF-8) below ``folder`` as rows shaped like ``suspect_rows``.

    Files that the register of ``deliveries`` does not name are left out.
    """
    return _with_delivery(_read(spark, folder, files, SUSPECT_FILE_COLUMNS, "UTF-8"), deliveries, SUSPECT_RAW_COLUMNS)
