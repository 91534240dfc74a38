"""Erase the personal data of customers from every stored table, for good.

The ids of erased customers are kept in ``audit.erased_customers``. A run lands their extracts without
names and emails, so neither a new extract nor an old one applied again brings anything back. What is
stored already is rewritten in every version of every table, also in replaced ones and in what stopped
runs left behind. Rows, keys, validity and amounts stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import history as hist
from millrace.sources.warehouse import Warehouse

KEY = "customer_id"
PERSONAL = ("first_name", "last_name", "email")
ERASED = ("audit", "erased_customers")
# Stored tables with personal data or names made from it.
TABLES = (("bronze", "customers"), ("silver", "customers_scd2"), ("silver", "orders_enriched"), ("gold", "fct_orders"))


def erased_customers(warehouse: Warehouse) -> DataFrame | None:
    """The ids of all customers erased so far, each once, or None if there are none."""
    return warehouse.read(*ERASED).select(KEY).distinct() if warehouse.exists(*ERASED) else None


def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` of any stored table with the personal data of ``erased`` customers removed."""
    marked = rows.join(erased.select(KEY, F.lit(True).alias("_erased")), KEY, "left")
    blank = {c: F.lit(None).cast("string") for c in PERSONAL} | {"customer_name": F.lit(""), "email_is_null": F.lit(True)}
    marked = marked.withColumns({c: F.when(F.col("_erased"), value).otherwise(F.col(c)) for c, value in blank.items() if c in rows.columns})
    if "scd_hash" in rows.columns:
        known = F.when(F.isnull("_erased"), F.col("_known_hash"))
        marked = hist.with_hash(marked.withColumn("_known_hash", F.col("scd_hash")), hist.CUSTOMER_HISTORY)
        marked = marked.withColumn("scd_hash", F.coalesce(known, "scd_hash"))
    return marked.select(rows.columns)


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Erase ``customers`` (one column ``customer_id``). Doing so again changes nothing."""
    known = erased_customers(warehouse)
    fresh = customers.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    # The list comes first: a run that stops from here on is completed by the next one.
    warehouse.append(fresh if known is None else fresh.join(known, KEY, "left_anti"), *ERASED)
    erased = erased_customers(warehouse)
    for layer, table in TABLES:
        warehouse.rewrite_stored_rows(layer, table, lambda rows: without_personal_data(rows, erased))
