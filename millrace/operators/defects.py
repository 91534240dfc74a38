"""Repeatable defect injection into existing DataFrames, for testing quality rules at scale.

Whether a row is hit depends only on its key, a seed and a rate, never on partitioning or run:
``pick(k, t, r)`` is true when ``(k * 7919 + t) mod 10000``, taken non-negative, is below
``r * 10000``. The same key is therefore hit in every extract, and the same arguments always hit
the same rows. Each injector is one projection: no shuffle, no row added or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import format_mixed_timestamp

# Multiplier that spreads consecutive keys over the 10,000 pick slots.
PICK_MULTIPLIER = 7919
PICK_SLOTS = 10000


def pick(key: str | Column, salt: int, rate: float) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    slot = F.pmod(k.cast("long") * F.lit(PICK_MULTIPLIER) + F.lit(int(salt)), F.lit(PICK_SLOTS))
    return slot < F.lit(rate * PICK_SLOTS)


def inject_nulls(df: DataFrame, key: str, targets: dict[str, tuple[int, float]]) -> DataFrame:
    """Set each target column to NULL where ``pick(key, salt, rate)``; other values unchanged."""
    return df.withColumns({c: F.when(pick(key, salt, rate), F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, (salt, rate) in targets.items()})


def inject_sign_flips(df: DataFrame, key: str, targets: dict[str, tuple[int, float]]) -> DataFrame:
    """Negate each target column where picked; NULL stays NULL and zero stays zero."""
    return df.withColumns({c: F.when(pick(key, salt, rate), -F.col(c)).otherwise(F.col(c)) for c, (salt, rate) in targets.items()})


def inject_orphan_keys(df: DataFrame, key: str, fk: str, salt: int, rate: float, sentinel: int = -1) -> DataFrame:
    """Replace the foreign key by ``sentinel`` (a key no parent has) where picked."""
    return df.withColumn(fk, F.when(pick(key, salt, rate), F.lit(sentinel).cast(df.schema[fk].dataType)).otherwise(F.col(fk)))


def inject_sequence_violations(df: DataFrame, key: str, salt: int, rate: float) -> DataFrame:
    """Move picked settlements ``1 + key mod 3`` days before a non-NULL payment date."""
    days = F.pmod(F.col(key), F.lit(3)) + 1
    moved = F.col("payment_date") - F.make_dt_interval(days=days.cast("int"))
    return df.withColumn("settle_date",
                         F.when(pick(key, salt, rate) & F.col("payment_date").isNotNull(), moved)
                         .otherwise(F.col("settle_date")))


def inject_mixed_date_formats(df: DataFrame, ts: str, selector: str, out: str) -> DataFrame:
    """Render ``ts`` as text in the accepted layout chosen by ``selector mod 3``."""
    return df.withColumn(out, format_mixed_timestamp(ts, selector))
