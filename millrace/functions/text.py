"""Text normalisation for grouping keys that come from hand-typed source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c: str | Column) -> Column:
    """Strip surrounding white space (any kind) and lower-case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def normalized_or(c: str | Column, default: str = "unknown") -> Column:
    """:func:`normalized`, with NULL replaced by ``default``."""
    return F.coalesce(normalized(c), F.lit(default))
