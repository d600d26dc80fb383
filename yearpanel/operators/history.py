"""The panel through time: every state of every row, and what its revisions tell about later ones."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.operators.panel import CELL_KEYS
from yearpanel.schemas import CASE_MEASURES, PANEL_COLUMNS, SUSPECT_MEASURES


def panel_history(typed_cases: DataFrame, typed_suspects: DataFrame) -> DataFrame:
    """Each state of each panel row with the period ``valid_from`` to ``valid_to`` in which it held.

    ``valid_to`` is the first moment after the period, and null while the state
    holds. A row begins when both sides have a valid release; releases that
    change no measure begin no new period.

    Releases of both sides are put in order within their cell, where each side
    carries its last state forward. All steps share one shuffle on the cell.
    Ties on the release time go to the greater measures, as in the panel.
    """
    case_state, suspect_state = F.struct(*CASE_MEASURES), F.struct(*SUSPECT_MEASURES)
    cases = typed_cases.select(*CELL_KEYS, "released_at", case_state.alias("_cases"))
    suspects = typed_suspects.select(*CELL_KEYS, "released_at", suspect_state.alias("_suspects"))
    releases = cases.unionByName(suspects, allowMissingColumns=True).repartition(*CELL_KEYS)
    moments = releases.groupBy(*CELL_KEYS, "released_at").agg(F.max("_cases").alias("_cases"), F.max("_suspects").alias("_suspects"))

    order = Window.partitionBy(*CELL_KEYS).orderBy("released_at")
    states = moments.select(
        *CELL_KEYS,
        F.col("released_at").alias("valid_from"),
        *[F.last(side, ignorenulls=True).over(order).alias(side) for side in ("_cases", "_suspects")],
    ).where("_cases is not null and _suspects is not null")
    order = Window.partitionBy(*CELL_KEYS).orderBy("valid_from")
    state = F.struct("_cases", "_suspects")
    changed = states.withColumn("_before", F.lag(state).over(order)).where(~state.eqNullSafe(F.col("_before")))
    lasting = changed.withColumn("valid_to", F.lead("valid_from").over(order))
    return lasting.select(*CELL_KEYS, "_cases.*", "_suspects.*", "valid_from", "valid_to").select(*PANEL_COLUMNS, "valid_from", "valid_to")


def editions(history: DataFrame, moments: list[datetime.datetime]) -> DataFrame:
    """The panel as it stood at each of ``moments``, which ``as_of`` names.

    Every state is compared with the caller's moments where it is read, so the
    history is neither shuffled nor read more than once.
    """
    asked = F.array(*[F.lit(str(m)).cast("timestamp_ntz") for m in sorted(set(moments))])
    held = lambda m: (m >= F.col("valid_from")) & (F.col("valid_to").isNull() | (m < F.col("valid_to")))
    return history.select(F.explode(F.filter(asked, held)).alias("as_of"), *PANEL_COLUMNS)


def final_forecast(typed_cases: DataFrame) -> DataFrame:
    """Recorded cases per key and year so far, and where they are likely to settle.

    A release's age is the number of full years between the statistical year and
    it. What a key's figures grew by from one age to the next, over all years
    known at both, is expected of the years that still have that age before them.

    Growth is read off the changes alone: at age b the figures of all years
    known up to b changed by some sum, and what they stood at before is the sum
    of earlier changes without those of years not known up to b. So no table of
    all ages is built, however far apart years lie. Areas are summed before
    keys meet, so a frequent key is no more than its years and ages.
    """
    age = F.greatest(F.year("released_at").cast("long") - F.col("year") - 1, F.lit(0).cast("long"))
    releases = typed_cases.select(*CELL_KEYS, "released_at", "cases", age.alias("age")).repartition(*CELL_KEYS)
    last = releases.groupBy(*CELL_KEYS, "age").agg(F.max(F.struct("released_at", "cases")).alias("_last"))
    before = F.lag("_last.cases").over(Window.partitionBy(*CELL_KEYS).orderBy("age"))
    change = F.col("_last.cases").cast("long") - F.coalesce(before, F.lit(0))
    changes = (
        last.select("key", "year", "age", change.alias("change"), F.year("_last.released_at").cast("long").alias("released"))
        .groupBy("key", "year", "age")
        .agg(F.sum("change").alias("change"), F.max("released").alias("released"))
    )
    newest = changes.agg(F.max("released")).scalar()
    known = F.greatest(newest - F.col("year") - 1, F.lit(0).cast("long"))
    totals = changes.groupBy("key", "year").agg(F.sum("change").alias("reported")).withColumn("known", known)

    # What stands at an age for growth to the next: changes enter at their age, whole years leave after the last they are known at.
    steps = changes.select("key", "age", F.col("change").alias("enters"), F.col("change").alias("grown")).unionByName(
        totals.select("key", F.col("known").alias("age"), (-F.col("reported")).alias("enters"), F.lit(0).cast("long").alias("grown"))
    )
    steps = steps.groupBy("key", "age").agg(F.sum("enters").alias("enters"), F.sum("grown").alias("grown"))
    earlier = Window.partitionBy("key").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("base", F.sum("enters").over(earlier)).where("age > 0 and grown <> 0 and base <> 0")
    growth = steps.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("age", ((F.col("base") + F.col("grown")) / F.col("base")).alias("factor")))).alias("_growth")
    )
    ahead = F.filter(F.coalesce("_growth", F.array().cast(growth.schema["_growth"].dataType)), lambda g: g["age"] > F.col("known"))
    predicted = F.aggregate(ahead, F.col("reported").cast("double"), lambda total, g: total * g["factor"])
    return totals.join(growth, "key", "left").select("key", "year", "reported", predicted.alias("predicted"))
