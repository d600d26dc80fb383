"""Deliveries that areas owe and have not made in time, watched while releases stream in."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators.typing import CASES, SUSPECTS, type_cases, type_suspects
from yearpanel.schemas import ALL_OFFENCES_KEY
from yearpanel.sources import store
from yearpanel.sources.tables import read_areas
from yearpanel.streaming.releases import run_stream, split_sides, stream_tables

#: Year up to which areas that still report owe deliveries.
OPEN_END_YEAR = 2021
DELIVERY_KEYS = ["source", "area_id", "year"]
FIRST_DELIVERIES = "source string, area_id bigint, year int, delivered_at timestamp_ntz"


def first_deliveries(case_raw: DataFrame, suspect_raw: DataFrame) -> DataFrame:
    """When each source, area and year was first delivered: its earliest valid row on all offences."""
    total = F.col("key") == ALL_OFFENCES_KEY
    cases = type_cases(case_raw.where(total)).select(F.lit(CASES).alias("source"), "area_id", "year", F.col("released_at").alias("delivered_at"))
    suspects = type_suspects(suspect_raw.where(total)).select(F.lit(SUSPECTS).alias("source"), "area_id", "year", F.col("released_at").alias("delivered_at"))
    return earliest(cases.unionByName(suspects))


def earliest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*DELIVERY_KEYS).agg(F.min("delivered_at").alias("delivered_at"))


def owed_deliveries(areas: DataFrame) -> DataFrame:
    """One row per source, area and reporting year with the last moment at which it is in time."""
    last = F.coalesce("last_year", F.lit(OPEN_END_YEAR))
    years = areas.where(F.col("first_year") <= last).select("area_id", F.explode(F.sequence("first_year", last)).alias("year"))
    due = F.make_timestamp_ntz(F.col("year") + 1, F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59.999999).cast("decimal(16,6)"))
    return years.select(F.explode(F.array(F.lit(CASES), F.lit(SUSPECTS))).alias("source"), "area_id", "year", due.alias("due_at"))


def alerts(spark: SparkSession, data_dir: str, now: datetime.datetime | None = None) -> DataFrame:
    """Every delivery that was late or is overdue at ``now``, by what the stream has seen so far.

    The register says what is owed, so an alert needs no row of its area: it
    stands from the moment its date has passed. It is worked out from the first
    deliveries, so a timely row that arrives later withdraws it, and none is
    lost or repeated. Without ``now`` every date counts as past.
    """
    seen = earliest(store.read_table(spark, stream_tables(spark, data_dir, "stream_deadlines").deliveries, FIRST_DELIVERIES))
    owed = owed_deliveries(read_areas(spark, data_dir))
    if now is not None:
        owed = owed.where(F.col("due_at") < F.lit(str(now)).cast("timestamp_ntz"))
    found = owed.join(seen, DELIVERY_KEYS, "left").where("delivered_at is null or delivered_at > due_at")
    return found.select(*DELIVERY_KEYS, "due_at", "delivered_at")


def overdue_deliveries(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every release not yet seen, then list the deliveries that were late or never made.

    A restart resumes from the checkpoint. A batch that is applied again
    replaces its own part of the table, so stopping at any point changes nothing.
    """
    tables = stream_tables(spark, data_dir, "stream_deadlines")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert_latest(spark, first_deliveries(*split_sides(batch)), tables.deliveries, earliest, f"batch-{batch_id}")

    run_stream(spark, data_dir, tables, on_batch, max_files_per_trigger)
    return alerts(spark, data_dir)
