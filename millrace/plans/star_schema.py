"""The sales star schema for BI tools: each sales line with its customer and product as they were at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import history as hist
from millrace.operators.star import day_dimension, known_or_unknown, version_dimension, with_unknown_member, with_version_in_force
from millrace.plans.layers import model, new_warehouse
from millrace.plans.retail import RetailModel
from millrace.sources.warehouse import Warehouse

DIMENSIONS = {"dim_customers": "customer_key", "dim_products": "product_key", "dim_stores": "store_key", "dim_days": "day_key"}


def write_star_schema(m: RetailModel, warehouse: Warehouse) -> None:
    """Store the four dimensions and ``gold.fct_sales``, one row per valid order line; readers see all five at once."""
    with warehouse.together():
        stores = m.raw.stores.select(F.col("store_id").cast("string").alias("store_key"), "*")
        for table, rows in (
                ("dim_customers", version_dimension(m.customers_history, hist.CUSTOMER_HISTORY, "customer_key")),
                ("dim_products", version_dimension(m.products_history, hist.PRODUCT_HISTORY, "product_key")),
                ("dim_stores", with_unknown_member(stores, "store_key")),
                ("dim_days", day_dimension(m.orders_latest, "order_date"))):
            warehouse.overwrite_unmeasured(rows, "gold", table)

        # Customers and stores are looked up once per order, before its lines multiply it.
        orders = with_version_in_force(m.orders_latest.select("order_id", "customer_id", "store_id", "order_date"),
                                       warehouse.read("gold", "dim_customers"), hist.CUSTOMER_HISTORY, "customer_key", "order_date")
        orders = orders.join(warehouse.read("gold", "dim_stores").select("store_id", "store_key"), "store_id", "left")
        lines = m.fct_order_items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                                         "gross_amount", "net_amount").join(orders, "order_id", "left")
        lines = with_version_in_force(lines, warehouse.read("gold", "dim_products"), hist.PRODUCT_HISTORY, "product_key", "order_date")
        keys = {"customer_key": F.col("customer_key"), "store_key": F.col("store_key"), "day_key": F.to_date("order_date").cast("string")}
        fact = lines.withColumns({name: known_or_unknown(key) for name, key in keys.items()}).drop("store_id", "order_date")
        warehouse.overwrite_unmeasured(fact, "gold", "fct_sales")


def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with customer tier, product category and list price as they were at order time, read from the star schema."""
    warehouse = new_warehouse(spark)
    write_star_schema(model(spark, source_dir), warehouse)
    sales = warehouse.read("gold", "fct_sales")
    attributes = {
        "dim_customers": [F.col("loyalty_tier").alias("tier_at_order")],
        "dim_products": [F.col("category").alias("category_at_order"), F.col("unit_price").alias("list_price_at_order")],
        "dim_stores": ["region"],
        "dim_days": [F.col("day").alias("order_day")],
    }
    for table, key in DIMENSIONS.items():
        sales = sales.join(warehouse.read("gold", table).select(key, *attributes[table]), key)
    return sales.select("order_item_id", "order_id", "order_day", "customer_id", "tier_at_order", "product_id", "category_at_order",
                        "list_price_at_order", "region", "quantity", "net_amount")
