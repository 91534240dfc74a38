"""Row fingerprints for change detection.

``row_hash`` joins the values' text with ``||`` and skips NULLs, so ``(a, NULL, b)`` and
``(a, b, NULL)`` hash alike; that is the established fingerprint of the history tables.
``null_safe_row_hash`` writes each NULL as the empty string so that every position counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the tracked values inside the hashed text.
HASH_SEPARATOR = "||"


def _as_text(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def plain_number(c: str | Column) -> Column:
    """A floating-point number as its shortest decimal text, also from ten million up, without an exponent."""
    value = F.col(c) if isinstance(c, str) else c
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(F.abs(value) >= 1e7, F.coalesce(digits, text)).otherwise(text)


def row_hash(cols: list[str] | tuple[str, ...]) -> Column:
    """Lowercase hex SHA-256 of the values' text joined by ``||``, NULLs skipped."""
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[_as_text(c) for c in cols]), 256)


def null_safe_row_hash(cols: list[str] | tuple[str, ...]) -> Column:
    """As :func:`row_hash` but each NULL is written as the empty string."""
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[F.coalesce(_as_text(c), F.lit("")) for c in cols]), 256)
