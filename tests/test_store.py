"""Tables that grow by parts: what is read, and how much merging writes again."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from yearpanel.sources import store

ROWS = "key long, release long, value long"


def latest(rows):
    """Of each key, the row of its latest release."""
    newest = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("release"), F.desc("value")))
    return rows.withColumn("_n", newest).where("_n = 1").drop("_n")


def test_parts_are_merged_by_level_and_keep_the_latest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_PARTS", 2)
    location, expected, draw = str(tmp_path / "table"), {}, random.Random(3)
    batches = [[(draw.randrange(12), draw.randrange(100), n) for _ in range(4)] for n in range(15)]
    order = [*range(10), 9, 3, *range(10, 15), 14]  # some batches are applied again, before and after their merge
    for n in order:
        for key, release, value in batches[n]:
            expected[key] = max(expected.get(key, (-1, -1)), (release, value))
        updates = spark.createDataFrame(batches[n], ROWS).coalesce(1)
        found = store.upsert_latest(spark, updates, location, latest, f"batch-{n}")
        assert {r.key: (r.release, r.value) for r in found.collect()} == expected

    parts = store._current_parts(spark, location)
    levels = [level for _, level, _ in parts]
    assert levels == sorted(levels, reverse=True) and max(levels) == 2
    assert max(levels.count(level) for level in levels) <= 2

    marks = store._marks(spark, location)
    merges = [store._merged(part) for _, part, _ in marks if store._merged(part)]
    assert len(merges) < len(order) / 2 and all(first < last for _, first, last in merges)


def test_a_stop_during_a_merge_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_PARTS", 2)
    location = str(tmp_path / "table")
    for n in range(3):
        store.write_part(spark.createDataFrame([(n, 1, n)], ROWS), location, f"batch-{n}")
    # A merge that was stopped leaves a folder that no finished write names.
    spark.createDataFrame([(7, 7, 7)], ROWS).write.parquet(os.path.join(location, "data-unfinished"))
    assert store.read_table(spark, location, ROWS).count() == 3
    again = store.upsert_latest(spark, spark.createDataFrame([(2, 1, 2)], ROWS), location, latest, "batch-2")
    assert sorted(r.key for r in again.collect()) == [0, 1, 2]
    assert len(store._current_parts(spark, location)) == 1
