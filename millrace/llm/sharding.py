"""Shards of near equal size through a fixed set of virtual slots.

Records are hashed into thousands of slots, and a small versioned table says which shard holds which
slot. Balancing edits that table only: a shard above its share gives up its smallest slots, and
those go to the shards that are emptiest at that point. Adding a shard is the same edit with one
more, empty shard. Everything but the two aggregates per slot works on at most ``SLOTS`` rows.

A record's size is the UTF-8 length of its text plus 16 bytes; a NULL text has no bytes of its own
and the checksum of empty text. Records with a NULL key are placed by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import scratch_folder

SLOTS = 8192
OVERHEAD_BYTES = 16
# A shard keeps its largest slots up to this share of the mean; the rest is free to fill gaps.
KEPT_SHARE = 0.85


def measure(records: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, size, text checksum and virtual slot of every record."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + OVERHEAD_BYTES
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    measured = records.select(F.col(key), size.alias("size"), crc.alias("text_crc32"))
    spread = F.when(F.col(key).isNull(), F.col("text_crc32"))
    return measured.withColumn("virtual_slot", F.pmod(F.xxhash64(key, spread), F.lit(slots)).cast("int"))


def slot_totals(measured: DataFrame) -> DataFrame:
    """Bytes and rows of every slot in use."""
    return measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def first_map(spark, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the slot map: slots dealt out in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, totals: DataFrame, shards: int) -> DataFrame:
    """The next version of the map: slots move until the shards' bytes are near equal."""
    sized = slot_map.join(F.broadcast(totals), "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    total = sized.agg((F.sum("bytes") / shards * KEPT_SHARE).alias("share"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    sized = sized.crossJoin(F.broadcast(total)).withColumn(
        "kept", F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("share"))

    # All slots in one row (their number is fixed), so that one fold can place the free ones in turn.
    free = F.array_sort(F.filter("slots", lambda s: ~s["kept"]),
                        lambda a, b: F.when(a["bytes"] != b["bytes"], F.signum(b["bytes"] - a["bytes"]).cast("int"))
                        .otherwise(a["virtual_slot"] - b["virtual_slot"]))
    kept = F.filter("slots", lambda s: s["kept"])
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("kept", lambda s: s["shard"] == shard), F.lit(0).cast("bigint"), lambda sum_, s: sum_ + s["bytes"]))

    def place(state, slot):
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        grown = F.transform(state["loads"], lambda load, i: F.when(i == emptiest, load + slot["bytes"]).otherwise(load))
        return F.struct(grown.alias("loads"), F.array_append(state["shards"], emptiest).alias("shards"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    row = (sized.agg(F.collect_list(F.struct("virtual_slot", "shard", "bytes", "kept")).alias("slots"))
           .select(kept.alias("kept"), free.alias("free")).withColumn("loads", loads)
           .select("kept", "free", F.aggregate("free", start, place, lambda state: state["shards"]).alias("placed")))
    moved = F.zip_with("free", "placed", lambda s, shard: F.struct(s["virtual_slot"], shard.alias("shard")))
    stay = F.transform("kept", lambda s: F.struct(s["virtual_slot"], s["shard"]))
    return row.select(F.inline(F.concat(stay, moved)))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the slot map and return it as stored."""
    path = f"{folder}/slot_map/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def assign(measured: DataFrame, slot_map: DataFrame, totals: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every record's shard, and its place among the shard's records, counted from 0 without gaps.

    A slot's records follow those of the shard's earlier slots, so only one slot is numbered at a time.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slot_map.join(F.broadcast(totals), "virtual_slot")
               .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32"))
    return (measured.withColumn("within", within).join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("before") + F.col("within") - 1).cast("bigint")).drop("before", "within"))


def shard_by_bytes(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put all records into ``shards`` shards of near equal bytes.

    Returns key, size, text_crc32, virtual_slot, shard and slot (the place in the shard). The sizes
    and both map versions are stored below the shared checkpoint folder, so texts are read once.
    """
    spark = records.sparkSession
    folder = scratch_folder(spark, "shards")
    measure(records, key, text).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    slot_totals(measured).coalesce(1).write.parquet(f"{folder}/slot_totals")
    totals = spark.read.parquet(f"{folder}/slot_totals")
    slot_map = store_map(first_map(spark, shards), folder, 1)
    slot_map = store_map(rebalance(slot_map, totals, shards), folder, 2)
    return assign(measured, slot_map, totals, key)
