"""Strict parse-or-NULL conversions of sheet text to numbers, times and dates.

Sheet values are text. A value converts only when its whole trimmed form has
one of the accepted shapes; anything else gives NULL instead of an error, so
one bad cell never fails a job. Times are assembled with
``try_make_timestamp_ntz`` from fixed-position digits, which makes the result
independent of the session time zone and rejects impossible dates
(``2024-02-30``, ``25:61``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.text import col_of, full_match

# A number is an optional minus, digits, and an optional dot with digits.
# 'NaN', 'inf', '1e1', '1,250.00' and '12O.50' do not qualify.
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_D2 = "[0-9]{2}"
_D4 = "[0-9]{4}"

# Accepted time shapes, written as (pattern, positions of year, month, day,
# hour, minute, second). Positions are (1-based start, length); None means 0.
# Shapes: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-ddTHH:mm,
# yyyy-MM-dd, dd/MM/yyyy HH:mm, dd/MM/yyyy, dd-MM-yyyy (day first).
_ISO_DATE = ((1, 4), (6, 2), (9, 2))
_DMY_DATE = ((7, 4), (4, 2), (1, 2))
TIME_SHAPES = [
    (f"{_D4}-{_D2}-{_D2} {_D2}:{_D2}:{_D2}", _ISO_DATE + ((12, 2), (15, 2), (18, 2))),
    (f"{_D4}-{_D2}-{_D2}T{_D2}:{_D2}:{_D2}", _ISO_DATE + ((12, 2), (15, 2), (18, 2))),
    (f"{_D4}-{_D2}-{_D2}T{_D2}:{_D2}", _ISO_DATE + ((12, 2), (15, 2), None)),
    (f"{_D4}-{_D2}-{_D2}", _ISO_DATE + (None, None, None)),
    (f"{_D2}/{_D2}/{_D4} {_D2}:{_D2}", _DMY_DATE + ((12, 2), (15, 2), None)),
    (f"{_D2}/{_D2}/{_D4}", _DMY_DATE + (None, None, None)),
    (f"{_D2}-{_D2}-{_D4}", _DMY_DATE + (None, None, None)),
]

# Dates accept fewer shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (time dropped),
# dd/MM/yyyy and dd-MM-yyyy.
DATE_SHAPES = [TIME_SHAPES[3], TIME_SHAPES[0], TIME_SHAPES[5], TIME_SHAPES[6]]


def _part(value: Column, pos) -> Column:
    if pos is None:
        return F.lit(0)
    start, length = pos
    return F.substring(value, start, length).cast("int")


def _from_shapes(value: Column, shapes) -> Column:
    options = []
    for pattern, (y, mo, d, h, mi, s) in shapes:
        built = F.try_make_timestamp_ntz(
            _part(value, y), _part(value, mo), _part(value, d),
            _part(value, h), _part(value, mi), _part(value, s),
        )
        options.append(F.when(full_match(value, pattern), built))
    return F.coalesce(*options)


# The parsers below expect text that is already trimmed (see
# ``runway.functions.text.clean_text``): trim a column once into its own
# column and parse that, so the trimming is not repeated in every branch.


def parse_timestamp(c: str | Column) -> Column:
    """Trimmed text to ``timestamp_ntz`` by the accepted time shapes, else NULL."""
    return _from_shapes(col_of(c), TIME_SHAPES)


def parse_date(c: str | Column) -> Column:
    """Trimmed text to ``date`` by the accepted date shapes, else NULL."""
    return _from_shapes(col_of(c), DATE_SHAPES).cast("date")


def is_number(c: str | Column) -> Column:
    """True when the trimmed value is a plain decimal number."""
    return F.coalesce(full_match(col_of(c), NUMBER_PATTERN), F.lit(False))


def parse_double(c: str | Column) -> Column:
    """Trimmed plain decimal text to double, else NULL."""
    value = col_of(c)
    return F.when(full_match(value, NUMBER_PATTERN), value.try_cast("double"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Trimmed plain decimal text to ``decimal(precision, scale)``, rounded half
    up; NULL when it does not parse or does not fit."""
    value = col_of(c)
    return F.when(
        full_match(value, NUMBER_PATTERN), value.try_cast(f"decimal({precision},{scale})")
    )


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Exact minutes from ``start`` to ``end`` as a decimal (NULL if either is)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("decimal(38,0)") / F.lit(60_000_000).cast("decimal(38,0)")
