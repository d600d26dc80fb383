"""Cell parsers, key repair and windows-1252 decoding on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yearpanel.functions.cells import decode_cp1252, is_count, parse_count, parse_rate, repair_key

# Made-up cells for the test, including deliberately malformed ones.
COUNT_CASES = [
    ("1,071,454", 1071454),
    (" 7", 7),
    ("7 ", 7),
    ("007", 7),
    ("1,2,3", 123),
    ("-7", -7),
    ("+7", 7),
    ("2,147,483,647", 2147483647),
    ("0", 0),
    (None, None),
    ("", None),
    ("   ", None),
    ("1.5", None),
    ("12 345", None),
    ("n/a", None),
    ("–", None),
    ("x", None),
    ("2,147,483,648", None),
    ("-", None),
    ("1-2", None),
    ("\t7", None),
    ("7\n", None),
    ("٣", None),
]


@pytest.mark.parametrize("text,expected", COUNT_CASES)
def test_parse_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    row = df.select(parse_count("c").alias("v"), is_count("c").alias("ok")).first()
    assert row.v == expected
    assert row.ok is (expected is not None)


@pytest.mark.parametrize(
    "text,expected",
    [("48.7", 48.7), (" 35.5 ", 35.5), ("007", 7.0), ("-1.0", -1.0), ("1,5", None), ("x", None), ("1.", None), (None, None)],
)
def test_parse_rate(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_rate("c").alias("v")).first().v == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("10677", "010677"),
        ("10000", "010000"),
        ("-5", "-00005"),
        ("0", "000000"),
        ("1.00E+05", "1**05"),
        ("3.46E+05", "3.46E+05"),
        ("1.23E+05", "1.23E+05"),
        ("100000", "100000"),
        ("------", "------"),
        ("1234567", "1234567"),
        ("Quelle: made-up note line", "Quelle: made-up note line"),
        ("abc", None),
        ("1E+05", None),
        ("1**05", None),
        ("+12", None),
        ("", None),
        (" 12", None),
    ],
)
def test_repair_key(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "k string")
    assert df.select(repair_key("k").alias("v")).first().v == expected


def test_repair_is_not_idempotent(spark):
    df = spark.createDataFrame([("1.00E+05",)], "k string")
    once = df.select(repair_key("k").alias("k"))
    assert once.first().k == "1**05"
    assert once.select(repair_key("k").alias("k")).first().k is None


def test_decode_cp1252(spark):
    text = "Fälle § € – „Groß“ ™"
    raw = text.encode("cp1252")
    undefined = bytes([0x41, 0x81, 0x8D, 0x8F, 0x90, 0x9D, 0x42])
    df = spark.createDataFrame([(bytearray(raw),), (bytearray(undefined),), (None,)], "b binary")
    got = [r.t for r in df.select(decode_cp1252("b").alias("t")).collect()]
    assert got == [text, "A�����B", None]


def test_decode_every_byte_matches_python(spark):
    every = bytes(range(256))
    df = spark.createDataFrame([(bytearray(every),)], "b binary")
    assert df.select(decode_cp1252("b").alias("t")).first().t == every.decode("cp1252", errors="replace")


def test_parse_count_stays_in_generated_code(spark):
    df = spark.createDataFrame([("1,234",)], "c string").select(parse_count("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def _python_count(text):
    """The count rule in plain Python: drop commas, trim spaces, signed digits, 32 bits."""
    if text is None:
        return None
    cleaned = text.replace(",", "").strip(" ")
    body = cleaned[1:] if cleaned[:1] in ("+", "-") else cleaned
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(cleaned)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def _python_repair(key):
    """The key repair rule in plain Python."""
    if len(key) < 6:
        body = key[1:] if key.startswith("-") else key
        if not body or not all("0" <= ch <= "9" for ch in body):
            return None
        value = int(key)
        return f"-{abs(value):05d}" if value < 0 else f"{value:06d}"
    return key.replace(".00E+", "**")


def test_count_and_key_rules_match_plain_python(spark):
    import random

    rnd = random.Random(11)
    pieces = list("0123456789,, +-.\tx") + ["E+", ".00E+", "\u0663", "\u2013", "2147483648", "007"]
    values = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 10))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [(r.v, r.k) for r in df.select(parse_count("c").alias("v"), repair_key("c").alias("k")).collect()]
    expected = [(_python_count(v), _python_repair(v)) for v in values]
    assert got == expected
    assert sum(1 for v, _ in expected if v is not None) > 100
