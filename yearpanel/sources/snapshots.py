"""Exported JSON snapshots: strict validation, import into rows, and export.

A snapshot document is either a label dictionary or a set of series, written
in one of two layouts:

* ``keyed``: one JSON object whose member names are offence keys, mapping to a
  label (text) or to a list of observations;
* ``lines``: one JSON object per non-empty line, ``{"key": ..., "series": [...]}``
  (label documents in this layout carry ``"label"`` instead of ``"series"``).

An observation has the 20 fields of a panel row under their export names. A
document is valid only when it decodes completely: nothing but white space
after the object, no member name twice, every observation with all 20 fields,
integers within 32 bits and a numeric clearance rate.

Spark's JSON reader accepts duplicate members and trailing text, so validity
is decided per document by a small Arrow-batched Python check; the rows are
then extracted by Spark's own ``from_json`` and ``explode`` from the valid
documents only. Each document is one row, so documents are spread over tasks
like any other rows.
"""

from __future__ import annotations

import json
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from yearpanel.schemas import OBSERVATION_FIELDS

KEYED = "keyed"
LINES = "lines"
LABELS = "labels"
SERIES = "series"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_RATE_FIELD = "clearanceRate"
#: Marks an observation without a clearance rate, whose number is then 0: the format wants one.
_RATE_MISSING = "clearanceRateMissing"
_FIELD_NAMES = [name for name, _ in OBSERVATION_FIELDS]

OBSERVATION_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name == _RATE_FIELD else IntegerType())
        for name, _ in OBSERVATION_FIELDS
    ]
    + [StructField(_RATE_MISSING, BooleanType())]
)
SERIES_DOCUMENT_SCHEMA = MapType(StringType(), ArrayType(OBSERVATION_SCHEMA))
LABEL_DOCUMENT_SCHEMA = MapType(StringType(), StringType())
SERIES_LINE_SCHEMA = StructType([StructField("key", StringType()), StructField("series", ArrayType(OBSERVATION_SCHEMA))])
LABEL_LINE_SCHEMA = StructType([StructField("key", StringType()), StructField("label", StringType())])

#: Why a document fails to decode, the reason that is named first coming first.
SYNTAX, REPEATED, MISSING, WRONG_TYPE = "syntax", "repeated member", "missing field", "wrong type"

CHECK_SCHEMA = StructType(
    [StructField("valid", BooleanType()), StructField("n_keys", IntegerType()), StructField("reason", StringType())]
)


# The document check runs in Python workers; ship this module's functions by
# value so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and _INT_MIN <= v <= _INT_MAX


def _is_number(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, float) and math.isfinite(v)


def _observation_faults(obs) -> set[str]:
    if not isinstance(obs, dict):
        return {WRONG_TYPE}
    faults = set()
    for name in _FIELD_NAMES:
        if name not in obs:
            faults.add(MISSING)
        elif not (_is_number(obs[name]) if name == _RATE_FIELD else _is_int(obs[name])):
            faults.add(WRONG_TYPE)
    return faults


def _value_faults(kind: str, value) -> set[str]:
    """Faults of one label or of one list of observations."""
    if kind == LABELS:
        return set() if isinstance(value, str) else {WRONG_TYPE}
    if not isinstance(value, list):
        return {WRONG_TYPE}
    return set().union(*map(_observation_faults, value))


def _line_faults(kind: str, line: dict) -> set[str]:
    value = "label" if kind == LABELS else "series"
    faults = {MISSING} if "key" not in line or value not in line else set()
    if not isinstance(line.get("key", ""), str):
        faults.add(WRONG_TYPE)
    return faults | _value_faults(kind, line[value]) if value in line else faults


def inspect_document(body: str | None, kind: str | None, layout: str | None) -> tuple[str | None, int | None]:
    """(reason, number of keys) of one document.

    The reason is None for a valid document, and the count is None for an
    invalid one. A document without body, or of an unknown kind or layout,
    counts as a fault of syntax.
    """
    if body is None or kind not in (LABELS, SERIES) or layout not in (KEYED, LINES):
        return SYNTAX, None
    faults = set()

    def members(pairs):
        found = dict(pairs)
        if len(found) < len(pairs):
            faults.add(REPEATED)
        return found

    texts = [body] if layout == KEYED else [line for line in body.split("\n") if line not in ("", "\r")]
    n_keys = 0
    try:
        for text in texts:
            found = json.loads(text, object_pairs_hook=members, parse_constant=_reject_constant)
            if not isinstance(found, dict):
                return SYNTAX, None
            if layout == KEYED:
                n_keys = len(found)
                faults.update(*(_value_faults(kind, v) for v in found.values()))
            else:
                n_keys += 1
                faults.update(_line_faults(kind, found))
    except (ValueError, RecursionError):
        return SYNTAX, None
    reason = next((r for r in (REPEATED, MISSING, WRONG_TYPE) if r in faults), None)
    return reason, None if reason else n_keys


def check_document(body: str | None, kind: str | None, layout: str | None) -> tuple[bool, int | None]:
    """(valid, number of keys) of one document; the count is None when invalid."""
    reason, n_keys = inspect_document(body, kind, layout)
    return reason is None, n_keys


@F.pandas_udf(CHECK_SCHEMA)
def _check_documents(body: pd.Series, kind: pd.Series, layout: pd.Series) -> pd.DataFrame:
    results = [inspect_document(b, k, lay) for b, k, lay in zip(body, kind, layout)]
    return pd.DataFrame(
        {
            "valid": [reason is None for reason, _ in results],
            "n_keys": pd.array([n for _, n in results], dtype="Int32"),
            "reason": pd.array([reason for reason, _ in results], dtype="string"),
        }
    )


def document_check(body: Column | str = "body", kind: Column | str = "kind", layout: Column | str = "layout") -> Column:
    """Struct ``(valid, n_keys, reason)`` for each document row."""
    return _check_documents(F.col(body) if isinstance(body, str) else body, kind, layout)


def validate_snapshots(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, kind, layout, valid and n_keys (NULL if invalid)."""
    checked = docs.select("doc_id", "kind", "layout", document_check().alias("_check"))
    return checked.select(
        "doc_id",
        "kind",
        "layout",
        F.col("_check.valid").alias("valid"),
        F.col("_check.n_keys").alias("n_keys"),
    )


def valid_documents(docs: DataFrame, kind: str, layout: str = KEYED) -> DataFrame:
    """Documents of one kind and layout that decode completely."""
    chosen = docs.where((F.col("kind") == kind) & (F.col("layout") == layout))
    return chosen.where(document_check().getField("valid"))


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Documents that fail to decode, whole, with the first ``reason``."""
    columns = ["doc_id", "area_id", "kind", "layout", "written_at", "body"]
    return docs.select(*columns, document_check().getField("reason").alias("reason")).where("reason is not null")


def document_lines(body: Column | str) -> Column:
    """The lines of a document that are not empty, split as the check splits them."""
    return F.filter(F.split(body, "\n"), lambda line: ~line.isin("", "\r"))


def import_labels(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, area_id, key, label) from valid keyed label documents."""
    valid = valid_documents(docs, LABELS)
    parsed = valid.select("doc_id", "area_id", F.from_json("body", LABEL_DOCUMENT_SCHEMA).alias("_m"))
    return parsed.select("doc_id", "area_id", F.explode("_m").alias("key", "label"))


def import_label_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, area_id, key, label) from valid label documents with one object per line.

    A key on several lines gives several rows.
    """
    valid = valid_documents(docs, LABELS, LINES)
    lines = valid.select("doc_id", "area_id", F.explode(document_lines("body")).alias("_line"))
    parsed = lines.select("doc_id", "area_id", F.from_json("_line", LABEL_LINE_SCHEMA).alias("_m"))
    return parsed.select("doc_id", "area_id", "_m.key", "_m.label")


def import_series(docs: DataFrame) -> DataFrame:
    """Flat panel rows (doc_id, area_id, key, year, measures...) from valid keyed series documents.

    Fields are renamed to panel column names; repeated years stay repeated.
    """
    valid = valid_documents(docs, SERIES)
    parsed = valid.select("doc_id", "area_id", F.from_json("body", SERIES_DOCUMENT_SCHEMA).alias("_m"))
    members = parsed.select("doc_id", "area_id", F.explode("_m").alias("key", "_series"))
    observations = members.select("doc_id", "area_id", "key", F.explode("_series").alias("_o"))
    return observations.select(
        "doc_id",
        "area_id",
        "key",
        *observation_columns("_o"),
    )


def observation_struct() -> Column:
    """A panel row as an export observation (camelCase field names), with a missing rate marked."""
    fields = {name: F.col(column) for name, column in OBSERVATION_FIELDS}
    fields |= {_RATE_FIELD: F.coalesce(fields[_RATE_FIELD], F.lit(0.0)), _RATE_MISSING: fields[_RATE_FIELD].isNull()}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def observation_columns(observation: str) -> list[Column]:
    """The panel columns of an export observation (undoes ``observation_struct``)."""
    fields = {name: F.col(f"{observation}.{name}") for name, _ in OBSERVATION_FIELDS}
    marked = F.coalesce(F.col(f"{observation}.{_RATE_MISSING}"), F.lit(False))
    fields[_RATE_FIELD] = F.when(~marked, fields[_RATE_FIELD])
    return [fields[name].alias(column) for name, column in OBSERVATION_FIELDS]


def nest_series(panel: DataFrame, group_keys: list[str]) -> DataFrame:
    """Per series, its observations as one list sorted by year.

    A series holds one observation per year, so each list is bounded by the
    number of years.
    """
    return panel.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("year").alias("_y"), observation_struct().alias("_o")))).alias(
            "_sorted"
        )
    ).select(*group_keys, F.col("_sorted._o").alias("series"))


def flatten_series(nested: DataFrame, group_keys: list[str]) -> DataFrame:
    """Turn per-series observation lists back into flat panel rows (undoes ``nest_series``)."""
    return nested.select(*group_keys, F.explode("series").alias("_o")).select(
        *group_keys, *observation_columns("_o")
    )


def write_series_lines(panel: DataFrame, path: str) -> None:
    """Write series snapshots in the ``lines`` layout: one ``{"key", "series"}`` per line.

    Each area's series has a line of its own, with ``area_id`` as a further
    member. Spark writes one file per task, so the export is parallel; files are
    replaced on rerun.
    """
    nest_series(panel, ["area_id", "key"]).write.mode("overwrite").json(path)


def write_labels_lines(labels: DataFrame, path: str) -> None:
    """Write the label dictionary as one ``{"key", "label"}`` object per line."""
    labels.select("key", "label").write.mode("overwrite").json(path)


def read_series_lines(spark, path: str) -> DataFrame:
    """Read series snapshots in the ``lines`` layout back into flat panel rows.

    ``area_id`` is null for lines without one. Malformed lines fail the read
    (FAILFAST); missing members and fields fail the check
    that follows.
    """
    schema = StructType(
        [StructField("area_id", LongType()), StructField("key", StringType()), StructField("series", ArrayType(OBSERVATION_SCHEMA))]
    )
    lines = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    incomplete = F.col("key").isNull() | F.col("series").isNull()
    # Checked in the value that is exploded: a filter would run after one that drops null lists.
    series = F.when(incomplete, F.raise_error(F.lit("line without key or series"))).otherwise(F.col("series"))
    rows = lines.select("area_id", "key", F.explode(series).alias("_o"))
    missing = F.exists(F.array(*[F.col(f"_o.{name}").isNull() for name in _FIELD_NAMES]), lambda field: field)
    # A filter is always evaluated, so the check cannot be pruned away.
    checked = rows.where(F.when(missing, F.raise_error(F.lit("observation with a missing field"))).otherwise(F.lit(True)))
    return checked.select("area_id", "key", *observation_columns("_o"))
