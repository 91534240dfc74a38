"""Jobs that build and store one bronze, silver or gold table, and the staged runs.

Each function takes ``(spark, source_dir)``: the folder holding the raw extracts as Parquet. Jobs
that persist a table write it below a fresh folder under the shared checkpoint root and return
the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import history as hist
from millrace.operators.returned_items import return_items
from millrace.plans.erasure import erase_customers, erased_customers
from millrace.plans.history import HistoryJob
from millrace.plans.retail import RetailModel
from millrace.plans.runs import MedallionRun
from millrace.session import configure, scratch_folder
from millrace.sources.raw import read_return_lines
from millrace.sources.warehouse import Warehouse, figures_of


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(configure(spark), "warehouse"))


def model(spark: SparkSession, source_dir: str) -> RetailModel:
    return RetailModel.load(configure(spark), source_dir)


def _store(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.overwrite(df, layer, table)
    return wh.read(layer, table)


def _bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _store(spark, model(spark, source_dir).bronze(name), "bronze", name)


# bronze
def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer extracts landed: dates parsed, raw text kept, missing email and tier flagged."""
    return _bronze(spark, source_dir, "customers")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product extracts landed with the parsed update time."""
    return _bronze(spark, source_dir, "products")


def bronze_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store list landed unchanged with the load time."""
    return _bronze(spark, source_dir, "stores")


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order header row landed, status updates and repeats included."""
    return _bronze(spark, source_dir, "orders")


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line landed unchanged with the load time."""
    return _bronze(spark, source_dir, "order_items")


def bronze_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments landed with payment and settlement dates parsed."""
    return _bronze(spark, source_dir, "payments")


def bronze_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns landed with the return date parsed."""
    return _bronze(spark, source_dir, "returns")


# silver: histories, committed per extract
def _history(spark: SparkSession, source_dir: str, name: str, spec: hist.HistorySpec) -> DataFrame:
    m = model(spark, source_dir)
    wh = new_warehouse(spark)
    job = HistoryJob(wh.scd2_history("silver", f"{name}_scd2"), spec)
    job.run(m.bronze(name))
    return job.current()


def customers_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer history after applying every extract, one commit per extract."""
    return _history(spark, source_dir, "customers", hist.CUSTOMER_HISTORY)


def products_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 product history after applying every extract, one commit per extract."""
    return _history(spark, source_dir, "products", hist.PRODUCT_HISTORY)


def customers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every customer key."""
    current = hist.current_rows(model(spark, source_dir).customers_history)
    return current.drop("valid_to", "is_current")


# silver: transactions
def orders_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest known header row, merged by order id; see :mod:`millrace.plans.upserts`."""
    from millrace.plans.upserts import merge_latest_orders

    m = model(spark, source_dir)
    return merge_latest_orders(new_warehouse(spark), m.raw.shop_orders)


def order_items_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order line with its defect flags and validity."""
    return _store(spark, model(spark, source_dir).order_items_validated, "silver", "order_items_validated")


def order_items_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid lines with gross and net amounts."""
    return _store(spark, model(spark, source_dir).order_items_priced, "silver", "order_items_priced")


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with current customer and store attributes."""
    return _store(spark, model(spark, source_dir).orders_enriched, "silver", "orders_enriched")


def payments_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct payment with its settlement-sequence flag and lag."""
    return _store(spark, model(spark, source_dir).payments_validated, "silver", "payments_validated")


def returns_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct return flagged when its order is unknown."""
    return _store(spark, model(spark, source_dir).returns_matched, "silver", "returns_matched")


# gold
def fct_return_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-grain returns fact: each returned item with the line sold and its part of the refund."""
    m = model(spark, source_dir)
    items = return_items(read_return_lines(spark, source_dir), m.returns_matched, m.order_items_validated)
    return _store(spark, items, "gold", "fct_return_items")


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-grain fact: the priced valid lines."""
    return _store(spark, model(spark, source_dir).fct_order_items, "gold", "fct_order_items")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-grain fact, the flagship table."""
    return _store(spark, model(spark, source_dir).fct_orders, "gold", "fct_orders")


# staged runs
def _run(spark: SparkSession, source_dir: str) -> MedallionRun:
    return MedallionRun(configure(spark), source_dir, new_warehouse(spark))


def bronze_ingest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all seven raw tables in one config-driven job and report their row counts."""
    return _run(spark, source_dir).bronze()


def silver_scd2_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring both histories up to date (landing bronze first) and report their size."""
    run = _run(spark, source_dir)
    run.bronze()
    return run.silver_scd2()


def silver_transform_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five silver tables from stored bronze and current histories."""
    run = _run(spark, source_dir)
    run.bronze()
    run.silver_scd2()
    return run.silver_transform()


def gold_aggregate_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both fact tables from stored silver tables and report the gold checks."""
    run = _run(spark, source_dir)
    run.bronze()
    run.silver_scd2()
    run.silver_transform()
    return run.gold()


def medallion_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole flow, raw to gold, with one row per written table."""
    return _run(spark, source_dir).run_all()


def table_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole flow, publish its tables to SQL, and list their columns, types and rows."""
    run = _run(spark, source_dir)
    run.run_all()
    return run.catalog()


def atomic_medallion_refresh(spark: SparkSession, source_dir: str, first_until: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
                             ) -> DataFrame:
    """Rows per table that a reader finds after a first run, after a stopped refresh and after the finished one.

    The first run knows what had landed before ``first_until``. The refresh on all rows stops once its
    histories are written, and starts again.
    """
    warehouse = new_warehouse(spark)

    class Stopped(Exception):
        pass

    def stop(stage: str) -> None:
        if stage == "silver_scd2":
            raise Stopped()

    def found() -> dict[str, int]:
        reader = Warehouse(spark, warehouse.root)
        return {name: found["rows"] for name, found in
                figures_of([(f"{layer}.{table}", reader.read(layer, table), {}) for layer, table, _ in first.written]).items()}

    first = MedallionRun(spark, source_dir, warehouse, known_before=first_until)
    first.run_all()
    moments = [found()]
    try:
        MedallionRun(spark, source_dir, warehouse).run_all(stop)
    except Stopped:
        moments.append(found())
    MedallionRun(spark, source_dir, warehouse).run_all()
    moments.append(found())
    rows = [(layer, table, *[moment[f"{layer}.{table}"] for moment in moments]) for layer, table, _ in first.written]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, first_rows BIGINT, stopped_rows BIGINT, final_rows BIGINT")


def customer_erasure(spark: SparkSession, source_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """The customer history after erasing ``customers`` (by default those missing in the latest extract) from all tables."""
    run = _run(spark, source_dir)
    run.run_all()
    if customers is None:
        extracts = run.warehouse.read("bronze", "customers").select("customer_id", "extract_id")
        latest = extracts.where(F.col("extract_id") == extracts.agg(F.max("extract_id")).first()[0])
        customers = extracts.join(latest, "customer_id", "left_anti")
    erase_customers(run.warehouse, customers)
    history = run.warehouse.read("silver", "customers_scd2").select(*hist.CUSTOMER_HISTORY.columns)
    erased = erased_customers(run.warehouse).withColumn("erased", F.lit(True))
    return history.join(erased, "customer_id", "left").select(history.columns + [F.coalesce("erased", F.lit(False)).alias("erased")])


def customer_extract_withdrawal(spark: SparkSession, source_dir: str, extract_id: int | None = None) -> DataFrame:
    """The customer history after taking back one extract (by default the last but one)."""
    bronze = model(spark, source_dir).bronze("customers")
    job = HistoryJob(new_warehouse(spark).scd2_history("silver", "customers_scd2"), hist.CUSTOMER_HISTORY)
    job.run(bronze)
    applied = job.table.state().get("applied", [])
    if len(applied) > 1:
        job.withdraw(bronze, applied[-2] if extract_id is None else extract_id)
    return job.current()


def scd2_restart_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history resumed after a run stopped between writing and committing a version.

    The first attempt is stopped right after the data of the second extract is written and
    before that version is committed; the second attempt starts again on the same inputs.
    """
    m = model(spark, source_dir)
    wh = new_warehouse(spark)
    table = wh.scd2_history("silver", "customers_scd2")
    bronze = m.bronze("customers")

    class Stopped(Exception):
        pass

    def stop_once(stage: str, extract_id: int, version: int) -> None:
        if stage == "written" and version == 2:
            raise Stopped()

    try:
        HistoryJob(table, hist.CUSTOMER_HISTORY).run(bronze, stop_once)
    except Stopped:
        pass
    HistoryJob(table, hist.CUSTOMER_HISTORY).run(bronze)
    return table.read()
