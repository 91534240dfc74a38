"""millrace: a PySpark library that turns messy retail batch extracts into trustworthy tables.

Raw extracts land in **bronze** (dates parsed, raw text kept, defects flagged, nothing dropped),
are versioned and validated in **silver** (type-2 dimension history, validated lines, payments
and returns) and modelled in **gold** (line-grain and order-grain fact tables). Every step is a
`DataFrame -> DataFrame` function built from Spark's own expressions, so Catalyst plans and
distributes the work.
"""

from millrace.session import configure

__all__ = ["configure"]
