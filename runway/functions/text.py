"""Text cleaning expressions: trimming, blanks, full-match patterns.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (tab, newline, no-break
# space, the Unicode space separators, ...). Sheet values are trimmed of these
# at both ends, the same set ``str.strip()`` removes.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Strip surrounding whitespace; inner whitespace, case and accents stay."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean_text(c: str | Column) -> Column:
    """Trimmed value, with a blank (NULL, empty or whitespace only) as NULL."""
    return F.nullif(trim_text(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL, empty or only whitespace."""
    return clean_text(c).isNull()


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing-newline slack)."""
    return col_of(c).rlike(r"\A(?:" + pattern + r")\z")


def width_exceeds(c: str | Column, width: int) -> Column:
    """True when a non-NULL value is longer than ``width`` characters."""
    return F.coalesce(F.length(col_of(c)) > F.lit(width), F.lit(False))


def null_as(c: str | Column, text: str) -> Column:
    """The value, or ``text`` when it is NULL (used to build hash keys)."""
    return F.coalesce(col_of(c), F.lit(text))
