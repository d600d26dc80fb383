"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder ``name`` under the session's shared checkpoint folder.

    The folder is unique to the call, so a repeated or concurrent run never
    reads or replaces another run's files.
    """
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex}")


def shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the checkpoint folder set on the context."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that did.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(key: str, wanted: int, total: int | Column) -> Column:
    """True for about ``wanted`` of ``total`` rows, the same ones in every run, by a hash of ``key``.

    The hash has 53 bits, so a sample of the largest tables has its full size too.
    """
    return F.shiftrightunsigned(F.xxhash64(key), 11) < F.lit(float(wanted)) / total * float(2**53)


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Rows that ``step`` makes of ``docs``, with the columns of ``docs``.

    ``added`` names the columns that the step adds for its own use. Those that
    ``docs`` already has are put aside meanwhile, so their values stay.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    found = step(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def open_location(location: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a location, for files that tasks write themselves."""
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location[len("file:") :]
    return pafs.FileSystem.from_uri(location)
