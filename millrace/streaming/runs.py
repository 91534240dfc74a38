"""Streaming jobs run over the raw extracts of a folder, each table read as a file stream.

Every function takes ``(spark, source_dir)``, streams the table files found in ``source_dir``,
runs until all available input is processed, and returns the resulting table. Targets,
checkpoints and state live in a fresh folder below the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import history as hist
from millrace.plans.retail import RetailModel
from millrace.session import configure, scratch_folder
from millrace.sources.raw import RawTables
from millrace.sources.warehouse import BucketedTable, HistoryTable, VersionedTable
from millrace.streaming import jobs
from millrace.streaming.sources import landed


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return landed(spark, source_dir, table, pattern=f"{table}.parquet")


def _scratch(spark: SparkSession, label: str) -> str:
    return scratch_folder(configure(spark), label)


def stream_bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines appended to bronze as they land, exactly once per source row."""
    root = _scratch(spark, "stream-order-items")
    jobs.ingest_order_items(_stream(spark, source_dir, "order_lines"), f"{root}/bronze/order_items", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bronze/order_items")


def stream_order_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order stream with exact re-delivered rows removed."""
    root = _scratch(spark, "stream-order-dedup")
    jobs.dedup_orders(_stream(spark, source_dir, "shop_orders"), f"{root}/orders", f"{root}/_checkpoint")
    return jobs.read_batches(spark, f"{root}/orders")


def stream_late_payment_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments split into bronze and a late-arrival quarantine; every source row with its route."""
    root = _scratch(spark, "stream-late-payments")
    jobs.split_late_payments(_stream(spark, source_dir, "payments"), f"{root}/bronze/payments",
                             f"{root}/quarantine/late_payments", f"{root}/_checkpoint")
    routed = []
    for path, late in ((f"{root}/bronze/payments", False), (f"{root}/quarantine/late_payments", True)):
        part = jobs.read_batches(spark, path)
        if part is not None:
            is_late = F.lit(True) if late else F.when(F.col("payment_date").isNotNull(), F.lit(False))
            routed.append(part.select("payment_id", "payment_date", "landed_at", is_late.alias("is_late")))
    out = routed[0]
    for more in routed[1:]:
        out = out.unionByName(more)
    return out


def stream_daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and distinct rows per order day from the order stream, too-late rows ignored."""
    root = _scratch(spark, "stream-daily-orders")
    table = VersionedTable(spark, f"{root}/daily_order_counts")
    jobs.daily_order_counts(_stream(spark, source_dir, "shop_orders"), table, f"{root}/_checkpoint")
    return jobs.emitted_days(table)


def stream_invalid_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed, invalid and undecidable distinct lines per landing day."""
    root = _scratch(spark, "stream-invalid-lines")
    products = RetailModel(RawTables.load(configure(spark), source_dir)).products_history
    table = VersionedTable(spark, f"{root}/invalid_line_counts")
    jobs.invalid_line_counts(_stream(spark, source_dir, "order_lines"), hist.current_rows(products), table,
                             f"{root}/_checkpoint")
    return table.read(part="counts")


def stream_fct_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact kept current by upserting the orders each micro-batch touches."""
    root = _scratch(spark, "stream-fct-orders")
    model = RetailModel(RawTables.load(configure(spark), source_dir))
    streams = {t: _stream(spark, source_dir, t) for t in jobs.FACT_SOURCES}
    table = BucketedTable(spark, f"{root}/fct_orders", "order_id")
    jobs.upsert_fct_orders(streams, model.customers_history, model.products_history, model.raw.stores, table,
                           f"{root}/landed", f"{root}/_checkpoint")
    return table.read()


def stream_customers_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history merged from the stream of extracts, one version per micro-batch and extract."""
    root = _scratch(spark, "stream-customers")
    table = HistoryTable(spark, f"{root}/customers_scd2")
    jobs.customers_history_stream(_stream(spark, source_dir, "customer_extracts"), table, f"{root}/landed",
                                  f"{root}/_checkpoint")
    return table.read()
