"""Each building block of the pipeline as a job over the raw extracts, to inspect one step alone.

The table-level jobs in :mod:`millrace.plans.layers` compose these steps; here every step is run
over whole tables and returns its own output, so a data engineer can look at what one step does
(which rows a flag marks, what a join attaches, what one history step changes) without running
the whole flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp
from millrace.operators import checks, history as hist, modeling, validate
from millrace.operators.ingest import SPEC_BY_NAME, ingest_timestamp, null_flags, preserve_raw_columns
from millrace.plans.history import HistoryJob
from millrace.plans.layers import bronze_ingest_run, customers_current, medallion_run, model, new_warehouse
from millrace.plans.runs import dq_summary
from millrace.session import configure, scratch_folder
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.raw import RAW_TABLES, raw_schema, read_raw


# sources and sinks
def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw table written as headered CSV, one folder per table; rows written per table."""
    root = scratch_folder(configure(spark), "csv-export")
    rows = []
    for table in RAW_TABLES:
        df = read_raw(spark, source_dir, table)
        write_csv(df, f"{root}/{table}")
        rows.append((table, f"{root}/{table}"))
    folders = spark.createDataFrame(rows, "table_name STRING, path STRING")
    counts = checks.table_row_counts([(t, read_csv(spark, p, raw_schema(t))) for t, p in rows])
    return folders.join(counts, "table_name").select("table_name", "path", F.col("row_count").alias("rows_written"))


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines exported as CSV and scanned back with their declared schema."""
    root = scratch_folder(configure(spark), "csv-scan")
    write_csv(read_raw(spark, source_dir, "order_lines"), f"{root}/order_lines")
    return read_csv(spark, f"{root}/order_lines", raw_schema("order_lines"))


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders stored in the warehouse, then read back by layer and name."""
    wh = new_warehouse(spark)
    wh.overwrite(model(spark, source_dir).bronze("orders"), "bronze", "orders")
    return wh.read("bronze", "orders")


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze table written twice to the same place; the second write replaces the first."""
    m = model(spark, source_dir)
    wh = new_warehouse(spark)
    rows = []
    for spec in SPEC_BY_NAME.values():
        wh.overwrite(m.bronze(spec.bronze_name), "bronze", spec.bronze_name)
        rows.append((spec.bronze_name, wh.overwrite(m.bronze(spec.bronze_name), "bronze", spec.bronze_name)))
    report = spark.createDataFrame(rows, "table_name STRING, rows_written BIGINT")
    stored = checks.table_row_counts([(t, wh.read("bronze", t)) for t, _ in rows])
    return report.join(stored.withColumnRenamed("row_count", "rows_stored"), "table_name")


def table_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of two runs appended to one check history."""
    m = model(spark, source_dir)
    figures = dq_summary(m.order_items_validated, m.payments_validated, m.returns_matched, m.orders_enriched,
                         m.fct_orders, m.customers_history, m.products_history, m.raw.items())
    figures = figures.checkpoint(eager=True)
    wh = new_warehouse(spark)
    for run in (1, 2):
        wh.append(figures.withColumn("run", F.lit(run)), "audit", "dq_history")
    return wh.read("audit", "dq_history")


def table_create_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history's commit log after two runs: created by the first, untouched by the second."""
    m = model(spark, source_dir)
    table = new_warehouse(spark).scd2_history("silver", "customers_scd2")
    for _ in range(2):
        HistoryJob(table, hist.CUSTOMER_HISTORY).run(m.bronze("customers"))
    log = table.commits(refresh=True)
    return spark.createDataFrame([(c["version"], c["applied_id"], c["rows"]) for c in log],
                                 "version INT, extract_id BIGINT, rows BIGINT")


# projections and predicates
def parse_mixed_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw date value of every raw table with its parsed timestamp (NULL when unreadable)."""
    out = []
    for table, df in model(spark, source_dir).raw.items():
        for c in checks.RAW_DATE_COLUMNS.get(table, ()):
            out.append(df.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.col(df.columns[0]).alias("row_id"), F.col(c).alias("raw_value"),
                                 parse_mixed_timestamp(c).alias("parsed")))
    return checks.union_all(out)


def preserve_raw_columns_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extracts with each date column renamed in place to ``<col>_raw``."""
    raw = model(spark, source_dir).raw.customer_extracts
    return raw.select(*preserve_raw_columns(raw, SPEC_BY_NAME["customers"].date_cols))


def null_flags_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extracts with ``email_is_null`` and ``loyalty_tier_is_null``."""
    raw = model(spark, source_dir).raw.customer_extracts
    return raw.select("customer_id", "extract_id", "email", "loyalty_tier", *null_flags(("email", "loyalty_tier")))


def ingest_timestamp_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with the run's load time."""
    m = model(spark, source_dir)
    return m.raw.stores.select("*", ingest_timestamp(m.run_ts))


def nonpositive_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line with its non-positive quantity and price flags."""
    lines = model(spark, source_dir).raw.order_lines.distinct()
    return lines.select("order_item_id", "quantity", "unit_price", *validate.nonpositive_flags())


def validity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each validated line's three flags and the validity they imply."""
    v = model(spark, source_dir).order_items_validated
    return v.select("order_item_id", "is_negative_quantity", "is_negative_price", "is_orphaned_product", "is_valid")


def flag_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines and matched returns, the rows kept where the business logic filters."""
    m = model(spark, source_dir)
    lines = validate.valid_rows(m.order_items_validated).select(F.lit("order_items").alias("table_name"),
                                                                 F.col("order_item_id").alias("row_id"))
    returns = m.returns_matched.where(~F.col("is_orphaned")).select(F.lit("returns").alias("table_name"),
                                                                     F.col("return_id").alias("row_id"))
    return lines.unionByName(returns)


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net amount of every valid line."""
    return model(spark, source_dir).order_items_priced.select("order_item_id", "quantity", "unit_price", "discount",
                                                              "gross_amount", "net_amount")


def dimension_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers as enrichment sees them: display name and tier."""
    return modeling.customer_dimension(model(spark, source_dir).current_customers)


def settlement_sequence_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct payment's settlement-sequence flag."""
    return model(spark, source_dir).payments_validated.select("payment_id", "payment_date", "settle_date",
                                                              "is_valid_settlement_sequence")


def settlement_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct payment's settlement lag in calendar days."""
    return model(spark, source_dir).payments_validated.select("payment_id", "payment_date", "settle_date",
                                                              "settlement_lag_days")


def payment_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments narrowed to what the order fact carries."""
    return modeling.payment_projection(model(spark, source_dir).payments_validated)


def zero_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: the rollup columns after absent values become 0 (gross stays NULL)."""
    return model(spark, source_dir).fct_orders.select("order_id", "valid_item_count", "order_gross_amount",
                                                      "order_net_amount", "return_count", "total_refund_amount")


# joins
def flag_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct line with ``is_orphaned_product`` (no current product has its key)."""
    return model(spark, source_dir).order_items_validated.select("order_item_id", "product_id", "is_orphaned_product")


def flag_orphan_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct return with ``is_orphaned`` (no order has its key)."""
    return model(spark, source_dir).returns_matched.select("return_id", "order_id", "is_orphaned")


def join_current_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order versions with the customer's current name and tier."""
    m = model(spark, source_dir)
    return m.orders_latest.join(modeling.customer_dimension(m.current_customers), "customer_id", "left").select(
        "order_id", "customer_id", "customer_name", "current_loyalty_tier")


def join_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order versions with the store's name, region and channel."""
    m = model(spark, source_dir)
    return m.orders_latest.join(modeling.store_dimension(m.raw.stores), "store_id", "left").select(
        "order_id", "store_id", "store_name", "region", "store_channel")


def join_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched orders with their valid-line rollup; orders without valid lines keep NULLs."""
    m = model(spark, source_dir)
    return m.orders_enriched.select("order_id").join(modeling.order_item_rollup(m.order_items_priced), "order_id", "left")


def join_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched orders with each of their payments (one row per payment)."""
    m = model(spark, source_dir)
    return m.orders_enriched.select("order_id").join(modeling.payment_projection(m.payments_validated), "order_id", "left")


def join_return_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched orders with their matched-return rollup."""
    m = model(spark, source_dir)
    return m.orders_enriched.select("order_id").join(modeling.order_return_rollup(m.returns_matched), "order_id", "left")


# history steps, shown on the customer history
def _extract(m, extract_id: int) -> DataFrame:
    return hist.snapshot_rows(m.bronze("customers").where(F.col("extract_id") == extract_id), hist.CUSTOMER_HISTORY)


def _history_before_last(m) -> tuple[DataFrame, DataFrame]:
    """The history after every extract but the last, and the last extract's snapshot."""
    bronze = m.bronze("customers")
    last = bronze.agg(F.max("extract_id")).first()[0]
    before = hist.history_from_snapshots(bronze.where(F.col("extract_id") < last), hist.CUSTOMER_HISTORY)
    return before, _extract(m, last)


def scd2_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history opened from the first extract."""
    m = model(spark, source_dir)
    first = m.bronze("customers").agg(F.min("extract_id")).first()[0]
    return hist.initial_load(_extract(m, first), hist.CUSTOMER_HISTORY)


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer key classified against the last extract: new, changed, unchanged or absent."""
    before, snapshot = _history_before_last(model(spark, source_dir))
    return hist.detect_changes(before, snapshot, hist.CUSTOMER_HISTORY)


def scd2_close_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open customer versions that the last extract closes, with their new ``valid_to``."""
    before, snapshot = _history_before_last(model(spark, source_dir))
    after = hist.apply_snapshot(before, snapshot, hist.CUSTOMER_HISTORY)
    opened = hist.current_rows(before).select("customer_id", "extract_id")
    closed = after.where(~F.col("is_current")).join(opened, ["customer_id", "extract_id"], "left_semi")
    return closed.select(*hist.CUSTOMER_HISTORY.columns)


def scd2_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer versions that the last extract opens (new and changed keys)."""
    before, snapshot = _history_before_last(model(spark, source_dir))
    after = hist.apply_snapshot(before, snapshot, hist.CUSTOMER_HISTORY)
    opened = after.join(before.select("customer_id", "extract_id"), ["customer_id", "extract_id"], "left_anti")
    return opened.select(*hist.CUSTOMER_HISTORY.columns)


def scd2_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history after applying the last extract to the history of all earlier ones."""
    before, snapshot = _history_before_last(model(spark, source_dir))
    return hist.apply_snapshot(before, snapshot, hist.CUSTOMER_HISTORY)


scd2_current = customers_current


# aggregations
def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order over valid lines: line count, gross and net."""
    return modeling.order_item_rollup(model(spark, source_dir).order_items_priced)


def order_return_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order over matched returns: return count and refunds."""
    return modeling.order_return_rollup(model(spark, source_dir).returns_matched)


bronze_ingest = bronze_ingest_run
medallion_pipeline = medallion_run
