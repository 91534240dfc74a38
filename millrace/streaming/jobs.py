"""Structured Streaming jobs over landing extracts.

Stateless ingest uses Spark's file sink, which commits each micro-batch exactly once through its
own log. Jobs that merge into earlier results use ``foreachBatch`` with a
:class:`~millrace.sources.warehouse.VersionedTable`: each micro-batch writes the next version of
its state and output and commits them with one log row carrying the batch id, so a batch that is
replayed after a restart is recognised and skipped, and a batch that stopped before its commit is
simply written again. Every job runs until the available input is processed (``availableNow``)
and can be started again on the same checkpoint to continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp
from millrace.operators import history as hist, modeling, validate
from millrace.operators.ingest import INGESTED_AT, SPEC_BY_NAME, bronze_table
from millrace.sources.raw import RAW_SCHEMAS, raw_schema
from millrace.session import checkpoint_root
from millrace.plans.history import HistoryJob
from millrace.sources.warehouse import BucketedTable, HistoryTable, VersionedTable, read_if_exists

BatchFn = Callable[[DataFrame, int], None]


def run_available(stream_writer) -> None:
    """Start a configured stream writer, process everything available, and wait for it."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# JSON text of timestamps keeps their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def fingerprint(cols: list[str]) -> Column:
    """A row identity over ``cols`` in which NULLs compare equal (SHA-256 of the JSON row)."""
    return F.sha2(F.to_json(F.struct(*cols), JSON_OPTIONS), 256)


def store_first_seen(rows: DataFrame, day: str, folder: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's rows that no earlier one had; returns all rows so far of the days it touches.

    ``row_key`` identifies a row and ``day`` is its partition. Only partitions of the batch's own days
    are read, however old they are, so repeats are found at any age and no row is ever too late. A
    replayed batch overwrites its own folder with the same rows.
    """
    spark = rows.sparkSession
    days = [r[0] for r in rows.select(day).distinct().collect()]
    of_days = F.col(day).isin(days) if days else F.lit(False)
    fresh = rows.dropDuplicates(["row_key"])
    known = read_if_exists(spark, folder)
    if known is not None:
        earlier = known.where((F.col("batch_id") < batch_id) & of_days).select("row_key")
        fresh = fresh.join(earlier, "row_key", "left_anti")
    # Rows of a day come together first, or every task would write a file for each day. Large days are split.
    fresh.hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(f"{folder}/batch_id={batch_id}")
    known = read_if_exists(spark, folder)
    if known is None:
        return fresh.limit(0)
    return known.where((F.col("batch_id") <= batch_id) & of_days)


# exactly-once append of landing rows
def ingest_order_items(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every landing order line to bronze order items, stamped with its micro-batch time."""
    bronze = stream.withColumn(INGESTED_AT, F.current_timestamp())
    run_available(bronze.writeStream.format("parquet").outputMode("append")
                  .option("path", target).option("checkpointLocation", checkpoint))


def dedup_orders(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Pass each distinct order row on once, whenever its repeats land.

    ``target`` is partitioned by micro-batch and landing day; :func:`read_batches` reads its rows.
    """
    cols = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"row_key": fingerprint(cols), "landed_day": F.to_date("landed_at")})
        store_first_seen(rows, "landed_day", target, batch_id)

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def late_flag(event: Column, landed_at: Column, hours: int) -> Column:
    """True when ``landed_at`` is more than ``hours`` after ``event``, NULL when ``event`` is NULL."""
    return F.when(event.isNull(), F.lit(None).cast("boolean")).otherwise(
        landed_at > event + F.make_dt_interval(hours=F.lit(hours)))


def split_late_payments(stream: DataFrame, bronze_target: str, quarantine_target: str, checkpoint: str,
                        late_after_hours: int = 48) -> None:
    """Route payments landing more than ``late_after_hours`` after payment to quarantine, the rest to bronze.

    Each micro-batch writes its own folder in both targets (overwritten on replay), so a restart
    never doubles a row.
    """
    spec = SPEC_BY_NAME["payments"]

    def write(batch: DataFrame, batch_id: int) -> None:
        landed_rows = bronze_table(batch, spec, None)
        marked = landed_rows.withColumn("_late", late_flag(F.col("payment_date"), F.col("landed_at"), late_after_hours))
        marked = marked.persist()
        marked.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(f"{quarantine_target}/batch_id={batch_id}")
        marked.where(~F.col("_late") | F.col("_late").isNull()).drop("_late").write.mode("overwrite").parquet(
            f"{bronze_target}/batch_id={batch_id}")
        marked.unpersist()

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows that a job wrote in one folder per micro-batch, without the columns it added."""
    df = read_if_exists(spark, path)
    return None if df is None else df.drop("batch_id", "row_key", "landed_day")


# micro-batch merges with committed state
def merge_per_batch(table: VersionedTable, step: Callable[[DataFrame, int], dict[str, DataFrame]]) -> BatchFn:
    """A ``foreachBatch`` function that writes ``step``'s parts as the next version and commits it."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied_ids():
            return
        version = (table.current_version() or 0) + 1
        rows = 0
        for part, df in step(batch, batch_id).items():
            rows += table.write_version(df, version, part)
        table.commit(version, batch_id, rows)

    return on_batch


def replace_days(table: VersionedTable, recount: DataFrame, day: str) -> dict[str, DataFrame]:
    """The table's next counts: those of recounted days replaced, all others kept."""
    before = table.read(part="counts")
    return {"counts": recount if before is None else before.join(recount.select(day), day, "left_anti").unionByName(recount)}


def emit_days(table: VersionedTable, version: int, landed: int | None, late_after_hours: int) -> dict:
    """Add to the emitted days of ``version`` those that are new or changed; returns the state to commit.

    With ``landed``, the latest landing time so far in microseconds, only days that it closes are new: no
    row that lands later can still count for them. Without it the input has ended and open days count too.
    """
    counts = table.spark.read.parquet(table.version_path(version, "counts"))
    earlier = table.read_segments("emitted")
    if earlier is None:
        counts = counts.withColumn("before", F.lit(None).cast("struct<orders: bigint, rows: bigint>"))
    else:
        last = earlier.groupBy("order_day").agg(F.max_by(F.struct("orders", "rows"), "version").alias("before"))
        counts = counts.join(last, "order_day", "left")
    if landed is not None:
        closes_at = F.unix_micros(F.date_add("order_day", 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(late_after_hours)))
        counts = counts.where((closes_at < landed) | F.col("before").isNotNull())
    fresh = counts.where(~F.col("before").eqNullSafe(F.struct("orders", "rows"))).select(
        "order_day", "orders", "rows", F.lit(version).alias("version"),
        F.when(F.col("before").isNotNull(), "corrected").otherwise("open" if landed is None else "closed").alias("reason"))
    return table.write_segment(fresh, version, "emitted")


def emitted_days(table: VersionedTable) -> DataFrame:
    """The latest emitted counts of every day."""
    last = table.read_segments("emitted").groupBy("order_day").agg(F.max_by(F.struct("orders", "rows"), "version").alias("last"))
    return last.select("order_day", "last.*")


def daily_order_counts(stream: DataFrame, table: VersionedTable, checkpoint: str, late_after_hours: int = 48) -> None:
    """Distinct orders and distinct rows per order day, ignoring rows that land too late.

    A row is too late when it lands more than ``late_after_hours`` after its own order, which does
    not depend on what else has landed; so files may arrive in any order. A day is emitted once the
    stream has reached a landing time at which it can't grow any more, or when the input ends. Should rows
    delivered later change it, it is emitted again. :func:`emitted_days` reads the result.
    """
    cols = stream.columns

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied_ids():
            return
        order_ts = parse_mixed_timestamp("order_date")
        in_time = F.col("landed_at") <= order_ts + F.make_dt_interval(hours=F.lit(late_after_hours))
        rows = batch.where(in_time).select(F.to_date(order_ts).alias("order_day"), "order_id", fingerprint(cols).alias("row_key"))
        seen = store_first_seen(rows, "order_day", f"{table.path}/seen", batch_id)
        parts = replace_days(table, seen.groupBy("order_day").agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"), F.count(F.lit(1)).cast("bigint").alias("rows")), "order_day")
        version = (table.current_version() or 0) + 1
        days = table.write_version(parts["counts"], version, "counts")
        landed = max(batch.agg(F.max(F.unix_micros("landed_at"))).first()[0] or 0, table.state().get("landed", 0))
        table.commit(version, batch_id, days, emit_days(table, version, landed, late_after_hours) | {"landed": landed})

    run_available(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    counts = table.read(part="counts")
    if counts is not None:
        version = table.current_version() + 1
        days = table.write_version(counts, version, "counts")
        table.commit(version, None, days, emit_days(table, version, None, late_after_hours) | {"landed": table.state()["landed"]})


def invalid_line_counts(stream: DataFrame, current_products: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Distinct landed lines, invalid lines and undecidable lines per landing day.

    Lines are validated as in :func:`millrace.operators.validate.order_items_validated` against
    ``current_products`` (a static table). An exact re-delivery is not counted twice.
    """
    cols = stream.columns

    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        lines = batch.withColumn("row_key", fingerprint(cols))
        flagged = validate.flag_missing_parent(lines, "product_id", current_products, "product_id", "is_orphaned_product")
        is_valid = validate.validity_flag_of(F.col("quantity") <= 0, F.col("unit_price") <= 0, F.col("is_orphaned_product"))
        rows = flagged.select(F.to_date("landed_at").alias("landed_day"), "row_key", is_valid.alias("is_valid"))
        seen = store_first_seen(rows, "landed_day", f"{table.path}/seen", batch_id)
        return replace_days(table, seen.groupBy("landed_day").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"), F.count_if(~F.col("is_valid")).cast("bigint").alias("invalid_lines"),
            F.count_if(F.col("is_valid").isNull()).cast("bigint").alias("unknown_lines")), "landed_day")

    run_available(stream.writeStream.foreachBatch(merge_per_batch(table, step)).option("checkpointLocation", checkpoint))


# Rows of the four streams travel as JSON text in one tagged stream.


def _tagged(stream: DataFrame, table: str) -> DataFrame:
    return stream.select(F.lit(table).alias("_table"), F.to_json(F.struct(*stream.columns), JSON_OPTIONS).alias("_row"))


def _rows_of(batch: DataFrame, table: str) -> DataFrame:
    return (batch.where(F.col("_table") == table)
            .select(F.from_json("_row", raw_schema(table), JSON_OPTIONS).alias("r"))
            .select("r.*"))


def _landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of ``table`` stored in per-batch folders below ``path``."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path).select(*raw_schema(table).fieldNames())


FACT_SOURCES = ("shop_orders", "order_lines", "payments", "order_returns")


def upsert_fct_orders(streams: dict[str, DataFrame], customers_history: DataFrame, products_history: DataFrame,
                      stores: DataFrame, table: BucketedTable, landed_root: str, checkpoint: str) -> None:
    """Keep the order fact current: each micro-batch recomputes and replaces the orders it touches.

    The four transaction streams are merged into one tagged stream. A micro-batch appends its rows
    to ``landed_root/<table>/batch_id=<id>`` (overwritten on replay), finds the order ids it
    touches, rebuilds exactly those orders' fact rows from all rows landed so far, and replaces them in
    the fact, whose other buckets stay as they are.
    """
    spark = customers_history.sparkSession
    checkpoint_root(spark)
    merged = None
    for name in FACT_SOURCES:
        tagged = _tagged(streams[name], name)
        merged = tagged if merged is None else merged.unionByName(tagged)
    current_customers = hist.current_rows(customers_history)
    current_products = hist.current_rows(products_history)

    def landed_so_far(name: str) -> DataFrame:
        return _landed(spark, f"{landed_root}/{name}", name)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied_ids():
            return
        batch = batch.persist()
        touched = None
        for name in FACT_SOURCES:
            rows = _rows_of(batch, name)
            rows.write.mode("overwrite").parquet(f"{landed_root}/{name}/batch_id={batch_id}")
            ids = rows.where(F.col("order_id").isNotNull()).select("order_id")
            touched = ids if touched is None else touched.unionByName(ids)
        touched = touched.distinct().checkpoint(eager=True)
        batch.unpersist()

        def of_touched(name: str) -> DataFrame:
            return landed_so_far(name).join(touched, "order_id", "left_semi")

        orders = of_touched("shop_orders")
        latest = modeling.latest_order_versions(orders)
        enriched = modeling.orders_enriched(latest, current_customers, stores)
        lines = bronze_table(of_touched("order_lines"), SPEC_BY_NAME["order_items"], None)
        priced = validate.order_items_priced(validate.order_items_validated(lines, current_products))
        payments = validate.payments_validated(bronze_table(of_touched("payments"), SPEC_BY_NAME["payments"], None))
        returns = validate.returns_matched(bronze_table(of_touched("order_returns"), SPEC_BY_NAME["returns"], None),
                                           orders)
        table.replace(modeling.fct_orders(enriched, priced, payments, returns), touched, batch_id)

    run_available(merged.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))


def customers_history_stream(stream: DataFrame, table: HistoryTable, landed_root: str, checkpoint: str,
                             spec: hist.HistorySpec = hist.CUSTOMER_HISTORY) -> None:
    """Merge customer extracts into the history as they arrive, one committed version per micro-batch
    and extract.

    Rows of one extract may arrive over several micro-batches. Each micro-batch stores the row that counts
    for every key of an extract, as far as it has arrived, under ``landed_root/batch_id=<id>``. A later
    row that is preferred to it replaces the version that the first one opened, also when later extracts
    are already applied. Commits name their micro-batch, so one that stopped midway goes on where it was.
    """
    spark = stream.sparkSession
    job = HistoryJob(table, spec)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = hist.snapshot_rows(bronze_table(batch, SPEC_BY_NAME["customers"], None), spec)
        rows.write.mode("overwrite").parquet(f"{landed_root}/batch_id={batch_id}")
        landed = spark.read.parquet(landed_root).where(F.col("batch_id") <= batch_id)
        # A handful of extract ids per micro-batch reach the driver.
        ids = sorted(r[0] for r in landed.where(F.col("batch_id") == batch_id).select(spec.order_col).distinct().collect())
        done = {c["applied_id"] for c in table.commits() if c["state"]["batch"] == batch_id}
        for extract_id in ids:
            if extract_id not in done:
                job.apply_extract(landed, extract_id, batch=batch_id)

    run_available(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))
