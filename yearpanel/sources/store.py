"""Output tables: where they live, full replacement, and latest-release upserts.

Tables are Parquet datasets under one shared root folder. The root comes from
the session: ``spark.yearpanel.tablesDir`` when set, otherwise a folder inside
the cluster's checkpoint directory (``spark.checkpoint.dir``), which every
executor can reach. A machine-local folder is never chosen here.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.operators.panel import CELL_KEYS, latest_cases, latest_suspects
from yearpanel.schemas import CASE_MEASURES, PANEL_COLUMNS, SUSPECT_MEASURES

TABLES_DIR_CONF = "spark.yearpanel.tablesDir"
#: Parts of one level that gather before they are merged into a part of the next level.
MERGE_PARTS = 16


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if root:
        return root
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"no output folder: set {TABLES_DIR_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return os.path.join(shared, "yearpanel_tables")


def table_location(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Folder of output table ``name``; ``scope`` separates tables per input."""
    root = tables_root(spark)
    if scope is not None:
        digest = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]
        return os.path.join(root, name, digest)
    return os.path.join(root, name)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder under the output root that no other run uses."""
    return os.path.join(tables_root(spark), f"{name}-{uuid.uuid4().hex}")


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _marks(spark: SparkSession, location: str) -> list[tuple[int, str, str]]:
    """(number, part, folder) of every finished write, oldest first."""
    fs, path = _file_system(spark, os.path.join(location, "_finished"))
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((int(number), part, folder) for number, part, folder in (n.split("@") for n in names))


def _merged(part: str) -> tuple[int, int, int] | None:
    """Level, first and last write of a merged part, by its name ``level-<n>-of-<first>-to-<last>``."""
    found = re.fullmatch(r"level-(\d+)-of-(\d+)-to-(\d+)", part)
    return tuple(map(int, found.groups())) if found else None


def _current_parts(spark: SparkSession, location: str) -> list[tuple[int, int, str]]:
    """(number, level, folder) of what makes up the table, oldest first: the newest write of each part.

    A merged part takes the place of all writes from its first to its last.
    """
    marks = _marks(spark, location)
    spans = [m[1:] for m in (_merged(part) for _, part, _ in marks) if m]
    left = [mark for mark in marks if not any(first <= mark[0] <= last for first, last in spans)]
    newest = {part: (number, (_merged(part) or (0,))[0], folder) for number, part, folder in left}
    return sorted(newest.values())


def _current_folders(spark: SparkSession, location: str) -> list[str]:
    return [os.path.join(location, folder) for _, _, folder in _current_parts(spark, location)]


def write_part(df: DataFrame, location: str, part: str) -> DataFrame:
    """Write ``df`` as ``part`` of the table at ``location``, in place of its earlier content.

    Every write goes to a folder of its own. An empty file whose name holds the
    part and the folder then makes it current, in one step. So a stop at any
    point leaves either the old or the new content, a repeated write changes
    nothing, and tables read earlier stay readable.
    """
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(location, folder))
    number = max((n for n, _, _ in _marks(spark, location)), default=0) + 1
    fs, mark = _file_system(spark, os.path.join(location, "_finished", f"{number:012d}@{part}@{folder}"))
    fs.create(mark, False).close()
    return spark.read.schema(df.schema).parquet(os.path.join(location, folder))


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``df`` and return what was written."""
    return write_part(df, location, "all")


def read_table(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Current rows of a table; with a schema, empty if nothing was written yet."""
    folders = _current_folders(spark, location)
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*folders)


def add_latest(spark: SparkSession, updates: DataFrame, location: str, latest, part: str | None = None) -> DataFrame:
    """Add ``updates`` to the table at ``location`` and return the rows that were written.

    Only the updates are written; ``latest`` picks the current rows on reading.
    A batch that may be applied again names its ``part``, which is then
    replaced.
    """
    written = write_part(latest(updates), location, part or f"add-{uuid.uuid4().hex}")
    while _merge_newest(spark, location, latest, updates.schema):
        pass
    return written


def upsert_latest(spark: SparkSession, updates: DataFrame, location: str, latest, part: str | None = None) -> DataFrame:
    """Add ``updates`` as ``add_latest`` does and return the table's rows; the latest release wins."""
    add_latest(spark, updates, location, latest, part)
    return latest(read_table(spark, location, updates.schema))


def _merge_newest(spark: SparkSession, location: str, latest, schema) -> bool:
    """Merge the newest parts if more than ``MERGE_PARTS`` of one level have gathered.

    Only parts of similar size meet, so a row is written again once per level,
    not at every merge: three times while the table takes in 5,000 batches.
    """
    parts = _current_parts(spark, location)
    level = parts[-1][1]
    newest = [part for part in parts if part[1] == level]
    if len(newest) <= MERGE_PARTS:
        return False
    # Parts of higher levels are older. What was written since then is merged or was replaced.
    first = max((number for number, other, _ in parts if other != level), default=0) + 1
    rows = spark.read.schema(schema).parquet(*[os.path.join(location, folder) for _, _, folder in newest])
    write_part(latest(rows), location, f"level-{level + 1}-of-{first}-to-{newest[-1][0]}")
    return True


def panel_from_sides(cases: DataFrame, suspects: DataFrame) -> DataFrame:
    """One-to-one join of the two latest-release side tables into panel rows."""
    c = cases.select(*CELL_KEYS, *CASE_MEASURES)
    s = suspects.select(*CELL_KEYS, *SUSPECT_MEASURES)
    return c.join(s, CELL_KEYS, "inner").select(*PANEL_COLUMNS)


def run_together(*jobs):
    """Run independent Spark jobs from parallel threads and return their results.

    Spark schedules the jobs side by side, so small jobs do not leave cores
    idle while they wait for each other.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def upsert_panel(
    spark: SparkSession, typed_cases: DataFrame, typed_suspects: DataFrame, location: str, part: str | None = None
) -> DataFrame:
    """Upsert both typed sides into the panel tables at ``location``; return the panel.

    Rows that a later load brings again name their ``part``, which is then replaced.
    """
    cases, suspects = run_together(
        lambda: upsert_latest(spark, typed_cases, os.path.join(location, "cases"), latest_cases, part),
        lambda: upsert_latest(spark, typed_suspects, os.path.join(location, "suspects"), latest_suspects, part),
    )
    return panel_from_sides(cases, suspects)
