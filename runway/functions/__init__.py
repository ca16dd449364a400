"""Column-level helpers shared by every operator."""

from runway.functions.hashing import joined_key, payload_json, record_hash, stable_id
from runway.functions.parse import (
    NUMBER_PATTERN,
    is_number,
    minutes_between,
    parse_date,
    parse_decimal,
    parse_double,
    parse_timestamp,
)
from runway.functions.text import (
    WHITESPACE,
    clean_text,
    full_match,
    is_blank,
    null_as,
    trim_text,
    width_exceeds,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE",
    "clean_text",
    "full_match",
    "is_blank",
    "is_number",
    "joined_key",
    "minutes_between",
    "null_as",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_timestamp",
    "payload_json",
    "record_hash",
    "stable_id",
    "trim_text",
    "width_exceeds",
]
