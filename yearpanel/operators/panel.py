"""Building the yearly panel from typed cases and suspects.

A panel row is one (area_id, key, year) with the case measures from the cases
side and the suspect total and bands from the suspects side.

Partitioning: every operator here groups or joins on the full
``(area_id, key, year)`` triple. The all-offences key is reported by every area
for every year, so hashing on the triple spreads it evenly; grouping on the key
alone would put a tenth of all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.schemas import CASE_MEASURES, PANEL_COLUMNS, SUSPECT_MEASURES

CELL_KEYS = ["area_id", "key", "year"]
SERIES_KEYS = ["area_id", "key"]


def latest_release(typed: DataFrame, measures: list[str]) -> DataFrame:
    """Keep, per (area_id, key, year), the row of the latest release.

    Identical repeats collapse to one row. Distinct rows that tie on
    ``released_at`` are broken by the measures so reruns agree (rows that tie
    on every measure give the same panel row whichever wins, so labels are
    not needed and never decoded for the panel). Spark turns the
    ``row_number() == 1`` filter into a per-partition group limit before the
    shuffle, so repeated deliveries are dropped map-side.
    """
    order = [F.col("released_at").desc()] + [F.col(m).desc_nulls_last() for m in measures]
    w = Window.partitionBy(*CELL_KEYS).orderBy(*order)
    return (
        typed.withColumn("_release_rank", F.row_number().over(w))
        .where(F.col("_release_rank") == 1)
        .drop("_release_rank")
    )


def latest_cases(typed_cases: DataFrame) -> DataFrame:
    return latest_release(typed_cases, CASE_MEASURES)


def latest_suspects(typed_suspects: DataFrame) -> DataFrame:
    return latest_release(typed_suspects, SUSPECT_MEASURES)


def latest_measures(typed: DataFrame, ranked: list[str], wanted: list[str]) -> DataFrame:
    """The ``wanted`` measures of each cell's latest release.

    ``ranked`` are the measures in the order in which they break ties. Those
    after the last wanted one cannot change its value, so they never enter the
    shuffle; without wanted measures the distinct cells are enough.
    """
    if not wanted:
        return typed.select(*CELL_KEYS).distinct()
    needed = ranked[: 1 + max(map(ranked.index, wanted))]
    latest = latest_release(typed.select(*CELL_KEYS, "released_at", *needed), needed)
    return latest.select(*CELL_KEYS, *[m for m in needed if m in wanted])


def join_sources(cases: DataFrame, suspects: DataFrame) -> DataFrame:
    """Inner join of the two sides on (area_id, key, year) into panel rows.

    Every matching pair gives a row, so repeats on either side multiply; rows
    without a partner are dropped; labels and release times are not compared.
    Both sides are hash-partitioned on the triple, which also spreads the
    all-offences key over all tasks.
    """
    c = cases.select(*CELL_KEYS, *CASE_MEASURES)
    s = suspects.select(*CELL_KEYS, *SUSPECT_MEASURES)
    return c.join(s, CELL_KEYS, "inner").select(*PANEL_COLUMNS)


def common_cells(typed_cases: DataFrame, typed_suspects: DataFrame) -> DataFrame:
    """The distinct (area_id, key, year) that both sides have.

    One aggregate over both sides holds each cell once. Two distinct sides and
    their join would hold it several times over in the memory of a task.
    """
    sides = typed_cases.select(*CELL_KEYS, F.lit(1).alias("_side")).unionByName(typed_suspects.select(*CELL_KEYS, F.lit(2).alias("_side")))
    cells = sides.dropna(subset=CELL_KEYS).groupBy(*CELL_KEYS).agg(F.bit_or("_side").alias("_sides"))
    return cells.where("_sides = 3").select(*CELL_KEYS)


def current_panel(typed_cases: DataFrame, typed_suspects: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Latest valid release per cell on each side, joined one to one.

    ``measures`` limits the result to those measures, which makes it cheaper;
    an empty list gives the cells alone.
    """
    wanted = CASE_MEASURES + SUSPECT_MEASURES if measures is None else measures
    if not wanted:
        return common_cells(typed_cases, typed_suspects)
    cases = latest_measures(typed_cases, CASE_MEASURES, [m for m in CASE_MEASURES if m in wanted])
    suspects = latest_measures(typed_suspects, SUSPECT_MEASURES, [m for m in SUSPECT_MEASURES if m in wanted])
    return cases.join(suspects, CELL_KEYS)


def common_keys(typed_cases: DataFrame, typed_suspects: DataFrame) -> DataFrame:
    """(area_id, key) pairs with at least one valid row on each side, any year.

    Both sides are made distinct first (partial aggregation collapses repeats
    map-side), so even a series delivered very many times costs one row per
    task in the join.
    """
    a = typed_cases.select(*SERIES_KEYS).distinct()
    b = typed_suspects.select(*SERIES_KEYS).distinct()
    return a.join(b, SERIES_KEYS, "left_semi")


def join_loss(latest_case_rows: DataFrame, latest_suspect_rows: DataFrame) -> DataFrame:
    """Cells present on exactly one side, with the side that has them."""
    c = latest_case_rows.select(*CELL_KEYS).withColumn("_in_cases", F.lit(True))
    s = latest_suspect_rows.select(*CELL_KEYS).withColumn("_in_suspects", F.lit(True))
    both = c.join(s, CELL_KEYS, "full_outer")
    return both.where(F.col("_in_cases").isNull() | F.col("_in_suspects").isNull()).select(
        F.when(F.col("_in_cases"), F.lit("cases")).otherwise(F.lit("suspects")).alias("only_in"),
        *CELL_KEYS,
    )


def sort_panel(df: DataFrame, by: str = "both") -> DataFrame:
    """Sort by key (code point order), by year, or by both; area breaks ties.

    A global sort is a range shuffle: use it for final output only.
    """
    columns = {"key": ["key", "area_id"], "year": ["year", "area_id"], "both": ["key", "year", "area_id"]}[by]
    return df.orderBy(*columns)


def preview(panel: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows in key, year and area order (a top-k, not a full sort)."""
    return panel.orderBy("key", "year", "area_id").limit(n)
