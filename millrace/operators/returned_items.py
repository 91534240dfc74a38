"""Returned items: which sold line each belongs to, and its part of the refund."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def return_items(return_lines: DataFrame, returns_matched: DataFrame, order_items_validated: DataFrame) -> DataFrame:
    """Every distinct return line with its order, product, validity and share of the refund.

    A line is valid if its return has a known order, the item was validly sold in that order and its
    quantity is above 0. A refund is split over the return's valid lines by quantity times sold price.
    Totals per item and per return are aggregated and joined back, so no group needs one task.
    """
    returns = returns_matched.select("return_id", "order_id", "refund_amount", (~F.col("is_orphaned")).alias("_known"))
    sold = order_items_validated.select(
        "order_item_id", "product_id", F.col("order_id").alias("_sold_in"), F.col("quantity").alias("_sold"),
        F.col("unit_price").alias("_price"), F.col("is_valid").alias("_sold_validly"))
    valid = F.col("_known") & F.col("_sold_validly") & (F.col("_sold_in") == F.col("order_id")) & (F.col("quantity") > 0)
    lines = (return_lines.distinct().join(returns, "return_id", "left").join(sold, "order_item_id", "left")
             .withColumn("is_valid", F.coalesce(valid, F.lit(False)))
             .withColumn("_value", F.when(F.col("is_valid"), F.col("quantity") * F.col("_price"))))
    counted = lines.where("is_valid")
    units = counted.groupBy("order_item_id").agg(F.sum("quantity").alias("_returned"))
    values = counted.groupBy("return_id").agg(F.sum("_value").alias("_total"))
    return lines.join(units, "order_item_id", "left").join(values, "return_id", "left").select(
        "return_line_id", "return_id", "order_item_id", "order_id", "product_id", "quantity", "is_valid",
        (F.col("is_valid") & F.coalesce(F.col("_returned") > F.col("_sold"), F.lit(False))).alias("is_over_returned"),
        (F.col("refund_amount") * F.col("_value") / F.col("_total")).alias("refund_amount"))


def refunds_by_product(sales: DataFrame, items: DataFrame, returns_matched: DataFrame, current_products: DataFrame,
                       category: F.Column) -> DataFrame:
    """Per product sold: units and net sales, units returned and refunds.

    Refunds of matched returns without a valid line stand in one more row without a product, so that all
    refunds of matched returns are accounted for.
    """
    valid = items.where("is_valid")
    sold = sales.groupBy("product_id").agg(F.sum("quantity").alias("sold_units"), F.sum("net_amount").alias("net_amount"))
    back = valid.groupBy("product_id").agg(F.sum("quantity").alias("returned_units"), F.sum("refund_amount").alias("refund_amount"))
    products = current_products.select("product_id", category.alias("category"))
    unassigned = (returns_matched.where(~F.col("is_orphaned")).join(valid.select("return_id").distinct(), "return_id", "left_anti")
                  .agg(F.sum("refund_amount").alias("refund_amount"))
                  .select(F.lit(None).cast("bigint").alias("product_id"), F.lit("unassigned").alias("category"), "refund_amount"))
    rows = (sold.join(products, "product_id", "left").join(back, "product_id", "left")
            .unionByName(unassigned, allowMissingColumns=True)
            .fillna(0, ["sold_units", "net_amount", "returned_units", "refund_amount"]))
    return rows.select("product_id", "category", "sold_units", "net_amount", "returned_units", "refund_amount",
                       F.when(F.col("net_amount") > 0, F.col("refund_amount") / F.col("net_amount")).alias("refund_share"))
