"""Keep or drop the rows whose key is in another table, without shuffling all of a wide table.

The wanted keys are first hashed into a bit table of fixed size, small enough to broadcast whatever
their number. Only rows that it lets through, the wanted ones and a few by chance, are shuffled for the
exact join. When most rows are wanted the table lets most of them through, and the join does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**24 bits in rows of 64 bits each.
WORDS = 1 << 18


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__maybe``: whether the key may be among ``keys``."""
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(`{key}`), 64) as int))")
    word = F.floor(place / 64).cast("int")
    table = keys.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    marked = rows.withColumn("__word", word).join(F.broadcast(table), "__word", "left")
    return marked.withColumn("__maybe", F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))).drop("__word", "__bits")


def rows_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``keys`` (one column ``key``)."""
    return _marked(rows, keys, key).where("__maybe").drop("__maybe").join(keys, key, "left_semi").select(rows.columns)


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``few`` on ``key``, where few rows find a partner."""
    return _marked(rows, few, key).where("__maybe").drop("__maybe").join(few, key)


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in ``keys`` (one column ``key``), those with a NULL key included."""
    marked = _marked(rows, keys, key)
    kept = marked.where("__maybe").drop("__maybe").join(keys, key, "left_anti").select(rows.columns)
    return marked.where("not __maybe").select(rows.columns).union(kept)
