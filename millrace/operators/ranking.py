"""Order-dependent operators that never gather a whole group (or the whole table) in one task.

* :func:`global_positions` numbers rows in a total order across the cluster: the rows are range
  partitioned on the full sort key (ties broken by a unique column, so a hot value is split across
  partitions like any other), checkpointed so the partition layout is fixed, numbered within each
  partition, and shifted by the row counts of the preceding partitions (one row per partition).
* :func:`chunked_lag` and :func:`chunked_running_sum` compute per-group ``lag`` and running sums
  in two levels: within ``(group, chunk)`` and across the chunks of a group, whose per-chunk
  summaries are small. With chunks from :func:`range_chunks` (range partitions of the total
  order) a customer holding a third of all orders is spread over many bounded tasks.
* :func:`top_k_with_ties` keeps the rows whose rank (1 + rows strictly larger) is at most k in each
  group, via a salted first pass: any row in the overall top k is within the top k of its salt
  bucket, so candidates are bounded by ``buckets * (k + ties)`` per group before the exact rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``, the 0-based position of each row in ``order`` (a total order), and
    ``_total``, the number of rows."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = ordered.select("*", F.spark_partition_id().alias("_pid"),
                              F.monotonically_increasing_id().alias("_mid"))
    # One row per partition: a proven-small table, broadcast back.
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn("_pos", F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))


def range_chunks(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: the range partition of each row in the total ``order``.

    Range partitioning splits even one key holding a large share of the rows into many
    partitions, and along ``order`` the chunk id never decreases, so chunks can serve
    :func:`chunked_lag` and :func:`chunked_running_sum` with a size bound of about one partition.
    The partitioned rows are checkpointed so the chunk ids stay fixed on recomputation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *[F.col(c) for c in order]).checkpoint(eager=True)
    return ordered.withColumn("_chunk", F.spark_partition_id())


def ntile_from_position(pos: Column, total: Column, n: int) -> Column:
    """Group 1..n of a 0-based position, group sizes differing by at most one, larger groups first."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return (F.when(pos < big, F.floor(pos / (q + 1)) + 1)
            .otherwise(r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1)).cast("int")


def ntile_scores(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """``df`` with column ``name``: the ntile (1..n) of each row in ``order``, computed distributedly."""
    positioned = global_positions(df, order)
    return positioned.withColumn(name, ntile_from_position(F.col("_pos"), F.col("_total"), n)).drop("_pos", "_total")


def _sort_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def chunked_lag(df: DataFrame, group: str, chunk: Column, order: list[str], carry: list[str]) -> DataFrame:
    """``df`` with ``prev_<c>`` for each ``carry`` column: the value on the preceding row of ``group``.

    Rows are ordered by ``order`` (unique within a group) and ``chunk`` must be monotone in that
    order (for example the day of a timestamp that leads the order).
    """
    out_cols = [c for c in df.columns if c != "_chunk"]
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(group, "_chunk").orderBy(*order)
    with_inner = rows.select("*", *[F.lag(c).over(inner).alias(f"_in_{c}") for c in carry],
                             F.row_number().over(inner).alias("_rn"))
    last = (rows.groupBy(group, "_chunk")
            .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry])).alias("_last")))
    across = Window.partitionBy(group).orderBy("_chunk")
    prev_last = last.select(group, "_chunk", F.lag("_last").over(across).alias("_prev"))
    joined = with_inner.join(prev_last, [group, "_chunk"], "left")
    return joined.select(
        *[F.col(c) for c in out_cols],
        *[F.when(F.col("_rn") == 1, F.col("_prev")[f"_v_{c}"]).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
          for c in carry],
    )


def chunked_running_sum(df: DataFrame, group: str, chunk: Column, order: list[str], value: str) -> DataFrame:
    """``df`` with ``running_<value>`` and ``seq`` (1-based) over each group's rows in ``order``."""
    out_cols = [c for c in df.columns if c != "_chunk"]
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_inner = rows.select("*", F.sum(value).over(inner).alias("_in_sum"), F.count(F.lit(1)).over(inner).alias("_in_n"))
    totals = rows.groupBy(group, "_chunk").agg(F.sum(value).alias("_c_sum"), F.count(F.lit(1)).alias("_c_n"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(group, "_chunk", F.sum("_c_sum").over(before).alias("_p_sum"),
                          F.sum("_c_n").over(before).alias("_p_n"))
    joined = with_inner.join(prior, [group, "_chunk"], "left")
    return joined.select(
        *[F.col(c) for c in out_cols],
        (F.coalesce("_p_sum", F.lit(0)) + F.col("_in_sum")).alias(f"running_{value}"),
        (F.coalesce("_p_n", F.lit(0)) + F.col("_in_n")).cast("int").alias("seq"),
    )


def top_k_with_ties(df: DataFrame, group: list[str], value: str, k: int, unique: str,
                    buckets: int | None = None) -> DataFrame:
    """Rows with ``rank = 1 + rows of the group with a strictly larger value`` at most ``k``, with ``rank``.

    NULL values are never ranked. ``buckets`` (default: the session's shuffle partitions, at
    least 64) sets how finely a group is salted in the first pass.
    """
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    scored = df.where(F.col(value).isNotNull())
    salt = F.pmod(F.xxhash64(F.col(unique)), F.lit(buckets))
    first = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    candidates = (scored.withColumn("_salt", salt)
                  .withColumn("_r", F.rank().over(first))
                  .where(F.col("_r") <= k)
                  .drop("_salt", "_r"))
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return candidates.withColumn("rank", F.rank().over(final).cast("int")).where(F.col("rank") <= k)
