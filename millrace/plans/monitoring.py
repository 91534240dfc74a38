"""Reports that watch deliveries, prices and closed months."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp
from millrace.operators import checks
from millrace.plans.layers import model

USUAL_DAYS = 7


def file_arrival_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed per table and day, with the days that got none or under half of the usual number marked.

    The usual number is the median of the seven days before; a table's first seven days have none.
    """
    raw = model(spark, source_dir).raw
    before = Window.partitionBy("table_name").orderBy("landed_day").rowsBetween(-USUAL_DAYS, -1)
    parts = []
    for table in ("shop_orders", "order_lines", "payments", "order_returns"):
        landed = raw.get(table).where(F.col("landed_at").isNotNull())
        days = landed.groupBy(F.to_date("landed_at").alias("landed_day")).agg(F.count(F.lit(1)).alias("rows"))
        span = days.agg(F.min("landed_day").alias("first"), F.max("landed_day").alias("last"))
        calendar = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("landed_day"))
        parts.append(calendar.join(days, "landed_day", "left")
                     .select(F.lit(table).alias("table_name"), "landed_day", F.coalesce("rows", F.lit(0)).alias("rows")))
    # The windows hold one row per day, however many rows land.
    ranked = checks.union_all(parts).withColumn("_before", F.sort_array(F.collect_list("rows").over(before)))
    usual = F.when(F.size("_before") == USUAL_DAYS, F.get("_before", F.lit(USUAL_DAYS // 2)))
    status = F.when(F.col("rows") == 0, "missing").when(F.col("rows") * 2 < F.col("usual_rows"), "low").otherwise("ok")
    return ranked.withColumn("usual_rows", usual).select("table_name", "landed_day", "rows", "usual_rows", status.alias("status"))


def _finite(c: str) -> Column:
    return F.abs(F.col(c)) < F.lit(float("inf"))


def price_deviation_report(spark: SparkSession, source_dir: str, share: float = 0.1) -> DataFrame:
    """Per product and order month: lines sold at a unit price more than ``share`` off the current price.

    Prices compare as the decimals they print, so a price exactly ``share`` off does not deviate.
    """
    m = model(spark, source_dir)
    current = (m.current_products.where(_finite("unit_price") & (F.col("unit_price") > 0))
               .select("product_id", F.col("unit_price").alias("current_price")))
    months = m.orders_latest.select("order_id", F.trunc("order_date", "month").alias("order_month"))
    lines = (m.fct_order_items.where(_finite("unit_price")).select("product_id", "order_id", "quantity", "unit_price")
             .join(current, "product_id").join(months, "order_id", "left"))
    gap = F.abs(F.col("unit_price") - F.col("current_price"))
    price, listed = (F.col(c).try_cast("decimal(24,8)") for c in ("unit_price", "current_price"))
    exact = F.abs(price - listed) > listed * F.lit(Decimal(str(share)))
    deviates = F.coalesce(exact, gap > F.col("current_price") * share)
    per = lines.withColumn("_off", deviates).groupBy("product_id", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_off").alias("deviating_lines"),
        F.max("current_price").alias("current_price"),
        F.max(gap / F.col("current_price")).alias("max_deviation"),
        F.sum(F.when(F.col("_off"), F.col("quantity") * F.col("unit_price"))).alias("charged_amount"),
        F.sum(F.when(F.col("_off"), F.col("quantity") * F.col("current_price"))).alias("list_amount"),
    )
    return per.where("deviating_lines > 0")


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's orders and net sales as known when the month closed, and as known now.

    A month closes at midnight after its last day. Known by then are the orders and lines that had
    landed and the products of the extracts taken so far; a line of any other product was not valid yet.
    """
    m = model(spark, source_dir)
    close = F.add_months("order_month", 1).cast("timestamp")
    rows = m.raw.shop_orders.select("order_id", "landed_at", "status", "customer_id", "store_id",
                                    F.col("order_date").alias("_text"), "channel")
    month = F.trunc(parse_mixed_timestamp(F.col("_text")), "month")
    claimed = rows.select("order_id", month.alias("order_month")).where("order_month IS NOT NULL").distinct()
    # An order belongs to a closed month if its latest version at that close was dated in it.
    closed = (rows.join(claimed, "order_id").where(F.col("landed_at") <= close)
              .groupBy("order_id", "order_month")
              .agg(F.max(F.struct("landed_at", "status", "customer_id", "store_id", "_text", "channel")).alias("_l"))
              .select("order_id", "order_month", F.col("_l._text").alias("_text"))
              .where(month == F.col("order_month")).select("order_id", "order_month", F.lit(True).alias("_closed")))
    final = (m.orders_latest.where(F.col("order_date").isNotNull())
             .select("order_id", F.trunc("order_date", "month").alias("order_month"), F.lit(True).alias("_final")))
    known = m.raw.product_extracts.groupBy("product_id").agg(F.min("extracted_at").alias("_known"))
    lines = (m.fct_order_items.select("product_id", "order_id", "landed_at", "net_amount").join(known, "product_id")
             .join(final.join(closed, ["order_id", "order_month"], "full_outer"), "order_id"))
    in_time = F.coalesce("_closed", F.lit(False)) & (F.greatest("landed_at", "_known") <= close)
    is_final = F.coalesce("_final", F.lit(False))
    per_order = lines.groupBy("order_month", "order_id").agg(
        F.max(in_time).alias("_closed"), F.sum(F.when(in_time, F.col("net_amount"))).alias("_closed_net"),
        F.max(is_final).alias("_final"), F.sum(F.when(is_final, F.col("net_amount"))).alias("_final_net"))
    return per_order.where("_closed OR _final").groupBy("order_month").agg(
        F.count_if("_closed").alias("closed_orders"),
        F.coalesce(F.sum("_closed_net"), F.lit(0.0)).alias("closed_net_amount"),
        F.count_if("_final").alias("final_orders"),
        F.coalesce(F.sum("_final_net"), F.lit(0.0)).alias("final_net_amount"))
