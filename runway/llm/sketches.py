"""Document fingerprints that tell how much of one text another one holds.

A fingerprint is a sketch: every word-shingle hash of the text below a fixed
bound, so about one in ``SHARE``. A hash that is kept for one text is kept for
every text that has it. So sketches of very unequal texts can be compared, and the
sketch of several texts together is made from theirs. A text that has no
hash below the bound keeps its smallest one, so that short texts can be told
apart, too.

Everything here is a column expression or a plan of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
SHARE = 8  # one in so many hashes is kept


def _joined(hashes: Column, step: int) -> Column:
    """Each hash together with the one ``step`` places on."""
    later = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _below(hashes: Column, share: int) -> Column:
    """The kept ones among ``hashes``: those below the bound, or else the smallest."""
    kept = F.filter(hashes, lambda h: h <= (1 << 64) // share - (1 << 63) - 1)
    return F.when(F.size(kept) > 0, kept).when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(kept)


def sketch(text: Column, shingle: int = SHINGLE, share: int = SHARE) -> Column:
    """The kept hashes of a text, ascending and without repeats.

    Words are what white space separates, in lower case. A text with fewer words
    than a shingle has all of them as its only shingle. A text without words,
    or null, has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    # Arrays of one array keep the inner one from being made anew at each use.
    hashes, width = F.transform(F.array(words), lambda w: F.transform(w, lambda x: F.xxhash64(x))), 1
    # Stretches of a word grow to the shingle's length by doubling.
    while width < shingle:
        step = min(width, shingle - width)
        hashes, width = F.transform(hashes, lambda h: _joined(h, step)), width + step
    # The last places have no whole shingle behind them.
    whole = F.transform(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - shingle + 1, F.lit(1))))
    return F.transform(whole, lambda h: F.sort_array(F.array_distinct(_below(h, share))))[0]


def merged(sketches: Column, share: int = SHARE) -> Column:
    """The sketch of several texts together, from an array of their sketches."""
    return F.sort_array(F.array_distinct(_below(F.flatten(sketches), share)))


def as_text(hashes: Column) -> Column:
    """A sketch in writing: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of one text's shingles that another has, too; 1 if it has none."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)), F.lit(1.0))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of two texts' shingles that both have; 1 if neither has any."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, sketch`` of every row."""
    return documents.select(F.col(doc_id).alias("doc_id"), sketch(F.col(text)).alias("sketch"))
