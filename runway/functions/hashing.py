"""Row payloads, content hashes and stable identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.text import null_as

_KEEP_NULLS = {"ignoreNullFields": "false"}


def payload_json(columns: Sequence[str]) -> Column:
    """JSON object of the given columns in order, NULLs written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), _KEEP_NULLS)


def record_hash(columns: Sequence[str]) -> Column:
    """Lower-case SHA-256 hex of the key-sorted JSON payload of ``columns``.

    Rows with equal values hash equally; NULL and the text 'null' differ
    because JSON keeps them apart.
    """
    return F.sha2(payload_json(sorted(columns)), 256)


def joined_key(parts: Sequence[Column], sep: str = "|", null_text: str = "None") -> Column:
    """Parts joined by ``sep`` with NULL written as ``null_text``."""
    return F.concat_ws(sep, *[null_as(p.cast("string"), null_text) for p in parts])


def stable_id(*parts: Column, length: int = 32) -> Column:
    """Hex identifier derived from the parts; equal parts give equal ids."""
    return F.substring(F.sha2(joined_key(list(parts), sep="\u001f", null_text="\u0000"), 256), 1, length)
