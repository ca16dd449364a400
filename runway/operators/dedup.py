"""Deduplication operators: first claim per key, blank and repeated rows,
and survivorship among conflicting rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.hashing import record_hash
from runway.functions.text import clean_text, is_blank
from runway.operators.ranking import flag_extreme, split_by_repeats
from runway.sources.sheets import LINEAGE


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim each column and turn blanks into NULL; other columns unchanged.

    Idempotent: no output value is empty or has surrounding whitespace.
    """
    return df.withColumns({c: clean_text(c) for c in columns})


def dedup_keep_first(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column] = tuple(LINEAGE),
    flag: str = "kept",
    scope: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Flag the first row of each non-NULL ``key`` in ``order`` as kept.

    Later rows with the key get False and NULL keys get NULL. Keys compare
    binary, so ids differing in case are different ids. Rows with other
    ``scope`` values do not matter to a row. ``reread`` is for rows that come
    from files (see ``flag_extreme``).
    """
    return flag_extreme(df, [*scope, key], order, flag, reread=reread)


def exclude_blank_and_duplicate_rows(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str] = tuple(LINEAGE),
    reason: str = "exclusion_reason",
    scope: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Add ``reason``: 'blank_row' when every column is blank, else
    'exact_duplicate' when an earlier row (in ``order``) has the same untrimmed
    values (NULL equal to NULL), else NULL.

    Identical rows are grouped by an aggregate whose key is a SHA-256 of the
    values (half of its bytes), so a group of copies holding most of the table is combined
    map-side rather than sorted in one task, and no row is shuffled twice over
    as its own key. With ``reread``, for rows that come from files, only rows that
    may have copies are moved.
    """
    row_key = F.substring(F.unhex(record_hash([*scope, *columns])), 1, 16)
    alone, rest = split_by_repeats(df, [*scope, *columns]) if reread else (None, df)
    marked = flag_extreme(rest.withColumn("_row_key", row_key), ["_row_key"], list(order), "_first_copy").drop("_row_key")
    if alone is not None:
        marked = alone.withColumn("_first_copy", F.lit(True)).unionByName(marked)
    all_blank = F.lit(True)
    for c in columns:
        all_blank = all_blank & is_blank(c)
    return marked.withColumn(
        reason,
        F.when(all_blank, F.lit("blank_row")).when(~F.col("_first_copy"), F.lit("exact_duplicate")),
    ).drop("_first_copy")


def survivorship(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    flag: str = "is_winner",
    group_size: str = "group_size",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Mark one winner per ``key``: the row greatest in ``order``.

    ``order`` lists the preference columns (for example date, priority,
    then lineage) and must end in a unique column so there are no ties.
    """
    return flag_extreme(df, [*scope, key], order, flag, latest=True, group_size=group_size)
