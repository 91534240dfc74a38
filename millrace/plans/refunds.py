"""Reports that account for every refund and every delivered order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalized_or
from millrace.operators.returned_items import refunds_by_product
from millrace.operators.validate import flag_missing_parent, line_amounts
from millrace.plans.layers import fct_return_items, model


def product_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and category: how much of the sales comes back as returned units and refunds."""
    m = model(spark, source_dir)
    return refunds_by_product(m.fct_order_items, fct_return_items(spark, source_dir), m.returns_matched, m.current_products,
                              normalized_or("category"))


def sales_value_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing month: delivered lines and their value by the first rule that keeps them out of net sales.

    Lines that no rule keeps out are ``reported``. Equal rows are counted before anything is joined, so
    thousands of copies travel as one row.
    """
    m = model(spark, source_dir)
    lines = m.raw.order_lines
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    known = flag_missing_parent(copies, "product_id", m.current_products, "product_id", "_no_product")
    known = line_amounts(flag_missing_parent(known, "order_id", m.raw.shop_orders, "order_id", "_no_order"))
    reason = (F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "missing_value")
              .when(F.col("_no_product"), "unknown_product")
              .when(F.col("quantity") <= 0, "nonpositive_quantity")
              .when(F.col("unit_price") <= 0, "nonpositive_price")
              .when(F.col("_no_order"), "unknown_order")
              .when(F.col("discount").isNull(), "missing_discount")
              .otherwise("reported"))
    counted = F.array(F.struct(reason.alias("reason"), F.lit(1).cast("bigint").alias("lines")),
                      F.struct(F.lit("repeated_row").alias("reason"), (F.col("_copies") - 1).alias("lines")))
    rows = known.select(F.trunc("landed_at", "month").alias("landed_month"), "gross_amount", "net_amount",
                        F.inline(counted)).where("lines > 0")
    return rows.groupBy("landed_month", "reason").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.abs("gross_amount") * F.col("lines")), F.lit(0.0)).alias("gross_amount"),
        F.coalesce(F.sum(F.when(F.col("reason") == "reported", F.col("net_amount"))), F.lit(0.0)).alias("net_amount"))
