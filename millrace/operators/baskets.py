"""Market-basket analysis over order baskets (the distinct products of each order).

Pair counts first drop products bought in fewer than ``min_orders`` baskets (a pair can be no
more frequent than either of its products). Pairs are then formed in blocks: a basket's products
are hashed into ``ceil(size / block)`` chunks, every product row is copied once per chunk of its
basket, and rows meet on ``(order, lower chunk, higher chunk)``. Each unordered pair of a basket
meets exactly once, and no join group holds more than about two blocks of rows, so even one
basket holding a third of all lines is spread over many tasks. Association rules of any length
use Spark's distributed FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` pairs; NULL products are left out."""
    return lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def pair_counts(basket_rows: DataFrame, min_orders: int = 2, block: int = 64) -> DataFrame:
    """``(product_a, product_b, orders, support)`` for pairs in at least ``min_orders`` baskets."""
    n_baskets = basket_rows.select("order_id").distinct().count()
    frequent = (basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("product_id"))
    kept = basket_rows.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block))).cast("int")
    placed = (kept.join(sizes, "order_id")
              .withColumn("_chunks", chunks)
              .withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int")))
    copies = placed.select("order_id", "product_id", "_chunk",
                           F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_other"))
    keyed = copies.select("order_id", "product_id", "_chunk",
                          F.least("_chunk", "_other").alias("_lo"), F.greatest("_chunk", "_other").alias("_hi"))
    a = keyed.select("order_id", "_lo", "_hi", F.col("product_id").alias("product_a"), F.col("_chunk").alias("_ca"))
    b = keyed.select("order_id", "_lo", "_hi", F.col("product_id").alias("product_b"), F.col("_chunk").alias("_cb"))
    same_block = F.col("_lo") == F.col("_hi")
    pairs = (a.join(b, ["order_id", "_lo", "_hi"])
             .where((F.col("product_a") < F.col("product_b")) & (same_block | (F.col("_ca") != F.col("_cb")))))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return (counted.where(F.col("orders") >= min_orders)
            .withColumn("support", (F.col("orders") / F.lit(float(max(n_baskets, 1)))).cast("double")))


def association_rules(basket_rows: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)`` with single-product consequents."""
    items = basket_rows.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].cast("bigint").alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
