"""Mixed-format source dates.

Source systems print a date in one of three layouts, chosen per value. Parsing tries them in the
order below and keeps the first that matches the *whole* string as a real calendar date; with the
strict parser (``CORRECTED`` policy) a two-digit field must have two digits, blanks and a ``T``
separator are rejected and impossible days such as 31/02 fail. Anything else, the empty string
included, becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted source layouts, in the order they are tried.
ACCEPTED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_timestamp(c: str | Column, formats: tuple[str, ...] = ACCEPTED_DATE_FORMATS) -> Column:
    """First whole-string match among ``formats`` as a timestamp in the session zone, else NULL."""
    text = _col(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def format_mixed_timestamp(ts: str | Column, selector: str | Column,
                           formats: tuple[str, ...] = ACCEPTED_DATE_FORMATS) -> Column:
    """Render ``ts`` in ``formats[selector mod len(formats)]``; NULL stays NULL."""
    pick = F.pmod(_col(selector), F.lit(len(formats)))
    out = None
    for i, fmt in enumerate(formats):
        out = (F.when(pick == i, F.date_format(_col(ts), fmt)) if out is None
               else out.when(pick == i, F.date_format(_col(ts), fmt)))
    return out
