"""Upsert of order headers by ``order_id``: the target keeps each order's latest known row.

Status updates keep landing for an order. A merge takes the rows of a batch that were never seen
before, keeps per order the greatest row by ``(landed_at, status)`` and adds the new rows to its
``versions``. Seen rows are remembered as fingerprints in a side table, one row each, committed with
the target, so a re-delivered row changes nothing and merging all rows at once or in any split gives
the same target. The side table lives in a few segments, whatever the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp
from millrace.sources.warehouse import VersionedTable, Warehouse

ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "status", "channel", "landed_at")
_PICK = ("landed_at", "status", "customer_id", "store_id", "order_date", "channel")
SEEN = "seen"


def with_row_key(rows: DataFrame) -> DataFrame:
    """The distinct order rows, each with the fingerprint of all its values."""
    # Timestamps keep their microseconds, so rows that differ by less than a millisecond stay apart.
    as_text = F.to_json(F.struct(*ORDER_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return rows.select(*ORDER_COLUMNS).distinct().withColumn("row_key", F.sha2(as_text, 256))


def merge(target: DataFrame | None, unseen: DataFrame) -> DataFrame:
    """The target after adding order rows it has not seen."""
    batch = unseen.groupBy("order_id").agg(F.max(F.struct(*_PICK)).alias("latest"), F.count(F.lit(1)).alias("versions"))
    if target is None:
        return batch
    # Both sides are at most one row per order; the union also keeps rows without an order id together.
    return (target.unionByName(batch).groupBy("order_id")
            .agg(F.max("latest").alias("latest"), F.sum("versions").alias("versions")))


def as_latest_orders(target: DataFrame) -> DataFrame:
    """The target in its published layout, with the order date parsed."""
    return target.select(
        "order_id",
        F.col("latest.customer_id").alias("customer_id"),
        F.col("latest.store_id").alias("store_id"),
        parse_mixed_timestamp(F.col("latest.order_date")).alias("order_date"),
        F.col("latest.status").alias("status"),
        F.col("latest.channel").alias("channel"),
        F.col("latest.landed_at").alias("landed_at"),
        "versions",
    )


def merge_batch(table: VersionedTable, batch_rows: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw order rows into the target and commit it; a committed batch is skipped."""
    if batch_id in table.applied_ids():
        return
    unseen = with_row_key(batch_rows)
    seen = table.read_segments(SEEN)
    if seen is not None:
        unseen = unseen.join(seen, "row_key", "left_anti")
    version = (table.current_version() or 0) + 1
    state = table.write_segment(unseen.select("row_key"), version, SEEN)
    rows = table.write_version(merge(table.read(), unseen), version)
    table.commit(version, batch_id, rows, state)


def merge_latest_orders(warehouse: Warehouse, shop_orders: DataFrame, batches: list[DataFrame] | None = None) -> DataFrame:
    """Merge ``batches`` (default: all rows as one batch) into ``silver.orders_latest``."""
    table = warehouse.history("silver", "orders_latest")
    for i, batch in enumerate(batches or [shop_orders], start=1):
        merge_batch(table, batch, i)
    return as_latest_orders(table.read())
