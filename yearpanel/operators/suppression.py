"""Tables of counts that are safe to publish: small counts hidden, and enough others that no sum gives them away."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from yearpanel.schemas import BANDS

# Workers get this module's functions with the plan and need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counts that could point to single persons.
SMALL = (1, 2)


def _bits(mask: int) -> list[int]:
    return [1 << i for i in range(mask.bit_length()) if mask >> i & 1]


def _is_exposed(masks: list[int], row: int, column: int) -> bool:
    """Whether the sums of rows and columns give away the hidden count at ``row`` and ``column``.

    Hidden counts link their row with their column. One can be computed exactly
    if no other way leads from its row to its column: where there is one, any
    amount can be moved around the circle without changing a sum.
    """
    reached = masks[row] & ~column
    if not reached:
        return True
    others = [m for r, m in enumerate(masks) if m & (m - 1) and r != row]
    while not reached & column:
        before, apart = reached, []
        for other in others:
            if other & reached:
                reached |= other
            else:
                apart.append(other)
        if reached == before:
            return True
        others = apart
    return False


def _way(masks: list[int], row: int, column: int) -> list[tuple[int, int]]:
    """Hidden counts that lead from ``row`` to ``column``, which the row does not hide itself; empty if none do."""
    ways = {c: [(row, c)] for c in _bits(masks[row])}
    reached, ahead = masks[row], list(ways)
    for by in ahead:
        for r, mask in enumerate(masks):
            if mask & by and mask & ~reached:
                for c in [column] if mask & column else _bits(mask & ~reached):
                    ways[c] = [*ways[by], (r, by), (r, c)]
                    ahead.append(c)
                if mask & column:
                    return ways[column]
                reached |= mask
    return []


def _cheapest_circle(masks: list[int], row: int, column: int, columns: int) -> tuple[int, int]:
    """The row and column that close a circle of four with a hidden count and as few more hidden ones as possible."""
    mask, free, best = masks[row], (1 << columns) - 1 & ~column, (4, 0, 0)
    for r, other in enumerate(masks):
        if r != row:
            pools = (mask & other & free, (mask ^ other) & free, free & ~(mask | other))
            more, pool = next((n, pool) for n, pool in enumerate(pools) if pool)
            best = min(best, (more + (not other & column), r, pool & -pool))
    return best[1:]


def hide_cells(small: list[int], columns: int) -> list[int]:
    """Columns to hide in each row of a table, as bits, given those of its small counts.

    Each count that the sums would give away is put into a circle of four
    cells, with as few more hidden ones as possible. Of these, all that are not
    needed are shown again. A single row has no column sums: two hidden
    counts are then enough.
    """
    masks = list(small)
    if not any(masks):
        return masks
    if len(masks) == 1:
        alone = not masks[0] & (masks[0] - 1)
        return [masks[0] | (2 if masks[0] == 1 else 1)] if alone else masks
    for row, mask in enumerate(small):
        for column in _bits(mask):
            if _is_exposed(masks, row, column):
                partner, other = _cheapest_circle(masks, row, column, columns)
                masks[row] |= other
                masks[partner] |= column | other
    # All hidden counts lie on circles now. Showing one can only give away those that every
    # other way from its row to its column uses. One that is needed stays so, whatever else is shown.
    for row, mask in enumerate(masks):
        for column in _bits(mask & ~small[row]):
            masks[row] &= ~column
            if any(_is_exposed(masks, *cell) for cell in _way(masks, row, column)):
                masks[row] |= column
    return masks


@F.pandas_udf(ArrayType(IntegerType()))
def _hidden_columns(small: pd.Series) -> pd.Series:
    return small.map(lambda masks: hide_cells([int(m) for m in masks], len(BANDS)))


def safe_tables(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Age counts of all areas of one parent per key and year, without counts that could point to persons.

    Each table has a row per area with its bands and their sum and, from two
    areas on, a row without area_id that holds each column's sum. Sums are
    always shown, hidden counts are null. Counts of 1 and 2 are hidden, and no
    hidden count can be computed from what is shown; none is hidden needlessly.

    A table is gathered in one row: it has as many entries as the register
    lists areas of one parent. Only the places of small counts go to Python.
    """
    counts = [F.col(b).cast("long").alias(b) for b in BANDS]
    small = sum((F.when(F.col(b).isin(*SMALL), F.lit(1 << i)).otherwise(F.lit(0)) for i, b in enumerate(BANDS)), F.lit(0))
    parents = areas.where("parent_area_id is not null").select("area_id", "parent_area_id")
    rows = panel.join(parents, "area_id").select(
        "parent_area_id", "key", "year", F.struct("area_id", *counts, sum(F.col(b).cast("long") for b in BANDS).alias("band_sum")).alias("row"), small.alias("small")
    )
    columns = [*BANDS, "band_sum"]
    tables = rows.groupBy("parent_area_id", "key", "year").agg(
        F.collect_list(F.struct("row", "small")).alias("rows"),
        F.struct(F.lit(None).cast("long").alias("area_id"), *[F.sum(f"row.{c}").alias(c) for c in columns]).alias("sums"),
    )
    hidden = F.arrays_zip(F.col("rows.row").alias("row"), _hidden_columns("rows.small").alias("hidden"))
    total = F.when(F.size("rows") > 1, F.array(F.struct(F.col("sums").alias("row"), F.lit(0).alias("hidden")))).otherwise(F.array())
    shown = tables.select("parent_area_id", "key", "year", F.inline(F.concat(hidden, total)))
    return shown.select(
        "parent_area_id",
        "row.area_id",
        "key",
        "year",
        *[F.when(F.col("hidden").bitwiseAND(1 << i) == 0, F.col(f"row.{b}")).alias(b) for i, b in enumerate(BANDS)],
        "row.band_sum",
    )
