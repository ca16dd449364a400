"""Row-level transforms of the cleaning rulebook: durations, case
normalisation, surrogate keys and the typed contract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.hashing import joined_key
from runway.functions.parse import minutes_between
from runway.functions.text import col_of, width_exceeds


def duration_status(start: Column, end: Column, cap_minutes: float = 720) -> Column:
    """'unparseable', 'negative', 'over_cap' or 'ok' for a pair of parsed times."""
    minutes = minutes_between(start, end)
    return (
        F.when(start.isNull() | end.isNull(), F.lit("unparseable"))
        .when(minutes < 0, F.lit("negative"))
        .when(minutes > F.lit(cap_minutes), F.lit("over_cap"))
        .otherwise(F.lit("ok"))
    )


def duration_minutes(start: Column, end: Column, scale: int = 2) -> Column:
    """Exact minutes between the times, rounded half up to ``scale`` places."""
    return F.round(minutes_between(start, end), scale).cast(f"decimal(8,{scale})")


def case_change(value: str | Column, case: str) -> Column:
    """The value in the target case ('lower' or 'upper')."""
    v = col_of(value)
    return F.lower(v) if case == "lower" else F.upper(v)


def surrogate_key(parts: Sequence[Column], sep: str = "|", null_text: str = "None") -> Column:
    """Lower-case SHA-256 hex of the parts joined by ``sep``, NULL as ``null_text``."""
    return F.sha2(joined_key(list(parts), sep=sep, null_text=null_text), 256)


def exceeds_any(widths: Mapping[str, int]) -> Column:
    """True when any column is wider than its declared width."""
    out = F.lit(False)
    for c, w in widths.items():
        out = out | width_exceeds(c, w)
    return out

