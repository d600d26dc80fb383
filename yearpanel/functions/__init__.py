"""Column-level building blocks: cell parsers, key repair and text decoding."""

from yearpanel.functions.cells import (
    collapse_spaces,
    count_text,
    count_value,
    decode_cp1252,
    has_wildcard,
    is_count,
    is_rate_or_null,
    parse_count,
    parse_rate,
    repair_key,
)

__all__ = [
    "collapse_spaces",
    "count_text",
    "count_value",
    "decode_cp1252",
    "has_wildcard",
    "is_count",
    "is_rate_or_null",
    "parse_count",
    "parse_rate",
    "repair_key",
]
