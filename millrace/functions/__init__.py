"""Column expressions shared by the operators: date parsing, hashing and text normalisation."""

from millrace.functions.dates import (
    ACCEPTED_DATE_FORMATS,
    format_mixed_timestamp,
    parse_mixed_timestamp,
)
from millrace.functions.hashing import null_safe_row_hash, row_hash
from millrace.functions.text import normalized, normalized_or

__all__ = [
    "ACCEPTED_DATE_FORMATS",
    "format_mixed_timestamp",
    "parse_mixed_timestamp",
    "null_safe_row_hash",
    "row_hash",
    "normalized",
    "normalized_or",
]
