"""History jobs: past editions of the panel, and figures still to come."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from yearpanel.operators import history as history_ops
from yearpanel.plans.ingest import typed_cases, typed_suspects
from yearpanel.sources import store


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table, every state of every panel row with its period, and return it."""
    history = history_ops.panel_history(typed_cases(spark, data_dir), typed_suspects(spark, data_dir))
    return store.overwrite_table(history, store.table_location(spark, "panel_history", scope=data_dir))


def panel_editions(spark: SparkSession, data_dir: str, moments: list[datetime.datetime]) -> DataFrame:
    """The panel at each of ``moments``, from the history table that ``panel_history`` wrote."""
    return history_ops.editions(store.read_table(spark, store.table_location(spark, "panel_history", scope=data_dir)), moments)


def final_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded cases per key and year, with a prediction of where later releases will take them."""
    return history_ops.final_forecast(typed_cases(spark, data_dir))
