"""Column expressions that decode and check single cells of the delivery files.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a count cell may hold: spaces, commas, a sign and ASCII digits.
_COUNT_CHARS = " ,+-0123456789"
# A decimal rate after trimming: optional sign, digits, optional point and digits.
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# A short suspect key that can be repaired: optional minus and digits.
_SHORT_KEY_PATTERN = r"\A-?[0-9]+\z"

KEY_WIDTH = 6

# Bytes 0x80-0x9F read as ISO-8859-1 give U+0080-U+009F; windows-1252 puts
# printable characters there and leaves five bytes undefined (U+FFFD).
_C1_CONTROLS = "".join(chr(code) for code in range(0x80, 0xA0))
_CP1252_HIGH = bytes(range(0x80, 0xA0)).decode("cp1252", errors="replace")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_text(c: Column | str) -> Column:
    """The cell with every comma removed and surrounding spaces trimmed."""
    return F.trim(F.replace(_col(c), F.lit(","), F.lit("")))


def count_value(c: Column | str) -> Column:
    """The integer of a cell already known to be a valid count (see ``is_count``).

    Spark's cast trims the surrounding spaces itself, so only the commas are
    removed here.
    """
    return F.replace(_col(c), F.lit(","), F.lit("")).try_cast("int")


def is_count(c: Column | str) -> Column:
    """True when the cell is a count: after removing every comma and trimming
    spaces, an optionally signed run of ASCII digits within the 32-bit range.

    ``1,071,454``, `` 7``, ``007`` and ``1,2,3`` (= 123) are counts; null,
    ``1.5``, ``12 345``, ``n/a``, ``\u2013`` and ``2,147,483,648`` are not. The
    character check rejects anything but spaces, commas, signs and digits in one
    pass (so tabs or fractions never reach the cast); the cast then rejects
    misplaced signs, inner spaces, empty text and overflow. Never NULL.
    """
    only_count_chars = F.length(F.translate(_col(c), _COUNT_CHARS, "")) == 0
    return F.coalesce(only_count_chars & count_value(c).isNotNull(), F.lit(False))


def parse_count(c: Column | str) -> Column:
    """Parse a count to a 32-bit int; NULL when the cell is not a count."""
    return F.when(is_count(c), count_value(c))


def parse_rate(c: Column | str) -> Column:
    """Parse a decimal rate such as ``48.7``; NULL for null or malformed text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def is_rate_or_null(c: Column | str) -> Column:
    """True when the cell is null or a well-formed decimal (never NULL)."""
    return _col(c).isNull() | parse_rate(c).isNotNull()


def repair_key(c: Column | str) -> Column:
    """Undo spreadsheet damage on an offence key, once.

    Keys shorter than six characters must be an optional minus and digits and
    are zero-padded as integers with the sign counting toward the width
    (``10677`` -> ``010677``, ``-5`` -> ``-00005``); other short keys give NULL.
    Longer keys get every ``.00E+`` replaced by ``**`` (``1.00E+05`` ->
    ``1**05``) and otherwise stay as they are. Applying it twice is wrong:
    ``1**05`` is short and not numeric.
    """
    key = _col(c)
    short = F.length(key) < KEY_WIDTH
    return (
        F.when(
            short & key.rlike(_SHORT_KEY_PATTERN),
            F.format_string(f"%0{KEY_WIDTH}d", key.try_cast("int")),
        )
        .when(~short, F.replace(key, F.lit(".00E+"), F.lit("**")))
    )


def decode_cp1252(c: Column | str) -> Column:
    """Decode windows-1252 bytes to text; undefined bytes become U+FFFD.

    ISO-8859-1 maps every byte to the code point of the same value, so decoding
    with it and then translating the 32 code points U+0080-U+009F gives exact
    windows-1252 without any session setting.
    """
    return F.translate(F.decode(_col(c), "ISO-8859-1"), _C1_CONTROLS, _CP1252_HIGH)


def has_wildcard(c: Column | str) -> Column:
    """True for summary keys that contain ``*`` anywhere."""
    return _col(c).contains("*")


def collapse_spaces(c: Column | str) -> Column:
    """Trim, collapse runs of white space to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))
