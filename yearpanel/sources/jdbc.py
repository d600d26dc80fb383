"""Publishing panel rows to a database over JDBC.

The address, credentials and driver are always supplied by the caller; nothing
here names a database. Two layouts are offered:

* one table for all series, with ``area_id`` and ``key`` columns: a single
  parallel write whatever the number of series;
* one table per offence key, named after the key. That costs one write per key;
  the keys are a fixed catalogue (their number does not grow with the data),
  and the writes are submitted concurrently so Spark runs them side by side.

Either way rows go to staging tables first, which take the names of the
published ones in a single step once all are complete. Readers see the old
edition or the new one, never a part of it, and a failed export changes nothing.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Table names may use letters, digits, '-', '*' and '_' only; staging adds up to 13 characters.
_SAFE_NAME = re.compile(r"[A-Za-z0-9*_-]{1,50}")
#: Databases that quote names with backticks and rename several tables in one statement.
_BACKTICK_URLS = ("jdbc:mysql:", "jdbc:mariadb:")


def check_table_name(name: str) -> None:
    if not _SAFE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} cannot be used as a table name")


def quoted(name: str, url: str) -> str:
    """``name`` as the database at ``url`` quotes it, which keeps its case."""
    quote = "`" if url.startswith(_BACKTICK_URLS) else '"'
    return f"{quote}{name}{quote}"


def connect(spark: SparkSession, url: str, properties: dict[str, str]):
    """A JDBC connection of the driver process, with the driver class that Spark's writers use."""
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    return jvm.java.sql.DriverManager.getConnection(url, settings)


def _execute(connection, statements: list[str]) -> None:
    statement = connection.createStatement()
    try:
        for sql in statements:
            statement.execute(sql)
    finally:
        statement.close()


def _existing(connection, names: list[str]) -> set[str]:
    """Those of ``names`` that are tables already."""
    found, tables = set(), connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), "%", None)
    while tables.next():
        found.add(tables.getString("TABLE_NAME"))
    return found & set(names)


def switch_statements(url: str, staged: dict[str, str], existing: set[str], run: str) -> tuple[list[str], list[str]]:
    """SQL that publishes the ``staged`` tables (by published name), and SQL that drops the old ones.

    The first statements have to run in one transaction. Where the database
    ends a transaction at every change of a table, they are a single statement.
    """
    renames = []
    for name, stage in staged.items():
        if name in existing:
            renames.append((quoted(name, url), quoted(f"{name}_old_{run}", url)))
        renames.append((quoted(stage, url), quoted(name, url)))
    if url.startswith(_BACKTICK_URLS):
        switch = ["RENAME TABLE " + ", ".join(f"{a} TO {b}" for a, b in renames)]
    else:
        switch = [f"ALTER TABLE {a} RENAME TO {b}" for a, b in renames]
    return switch, [f"DROP TABLE {quoted(f'{name}_old_{run}', url)}" for name in staged if name in existing]


def publish(
    frames: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    column_types: str | None = None,
    parallelism: int = 8,
) -> None:
    """Replace the content of each named table by its frame, all of them in one step.

    A table that does not exist is created; tables that are not named stay as
    they are. If any write fails, the staging tables of this run are dropped
    and the published ones keep their content.
    """
    if not frames:
        return
    spark, run = next(iter(frames.values())).sparkSession, uuid.uuid4().hex[:8]
    staged = {name: f"{name}_new_{run}" for name in frames}
    for name in frames:
        check_table_name(name)

    def write(name: str) -> None:
        writer = frames[name].write.mode("errorifexists")
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(url, quoted(staged[name], url), properties=properties)

    connection = connect(spark, url, properties)
    try:
        try:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(write, frames))
            connection.setAutoCommit(False)
            switch, cleanup = switch_statements(url, staged, _existing(connection, list(frames)), run)
            _execute(connection, switch)
            connection.commit()
        except Exception:
            if not connection.getAutoCommit():
                connection.rollback()
            left = _existing(connection, list(staged.values()))
            _execute(connection, [f"DROP TABLE {quoted(stage, url)}" for stage in sorted(left)])
            if not connection.getAutoCommit():
                connection.commit()
            raise
        _execute(connection, cleanup)
        connection.commit()
    finally:
        connection.close()
