"""Order modelling: latest order versions, enrichment, per-order rollups and the fact tables.

Per-order measures are aggregated *before* they are joined to the order grain, so the fact keeps
one row per order (per payment). The three ``order_id`` joins sit next to each other so they
share one hash partitioning of the order key; the rollups arrive already partitioned by it from
their aggregates, and partial (map-side) aggregation keeps the shuffled data at one row per order
and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp

ORDER_SOURCE_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "status", "channel", "landed_at")


def latest_order_versions(orders: DataFrame, order_date_col: str = "order_date") -> DataFrame:
    """One row per ``order_id``: its row with the latest ``landed_at``, the greatest status on a tie.

    ``orders`` carries the raw order columns (``order_date`` as source text in ``order_date_col``).
    ``versions`` counts the order's distinct rows. Repeats are removed over all columns (spread by
    the whole row) and the per-order pick and count are mergeable aggregates, combined map-side,
    so an order with any number of rows never gathers in one task.
    """
    rows = orders.select("order_id", "customer_id", "store_id", F.col(order_date_col).alias("_date_text"),
                         "status", "channel", "landed_at").distinct()
    pick = F.max(F.struct("landed_at", "status", "customer_id", "store_id", "_date_text", "channel"))
    latest = rows.groupBy("order_id").agg(pick.alias("_l"), F.count(F.lit(1)).alias("versions"))
    return latest.select(
        "order_id",
        F.col("_l.customer_id").alias("customer_id"),
        F.col("_l.store_id").alias("store_id"),
        parse_mixed_timestamp(F.col("_l._date_text")).alias("order_date"),
        F.col("_l.status").alias("status"),
        F.col("_l.channel").alias("channel"),
        F.col("_l.landed_at").alias("landed_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def customer_dimension(current_customers: DataFrame) -> DataFrame:
    """Current customer attributes for enrichment; two NULL names give the empty string."""
    return current_customers.select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        F.col("loyalty_tier").alias("current_loyalty_tier"),
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "region", F.col("channel").alias("store_channel"))


def orders_enriched(latest_orders: DataFrame, current_customers: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per order with the customer's current name and tier and the store's attributes."""
    joined = (latest_orders
              .join(customer_dimension(current_customers), "customer_id", "left")
              .join(store_dimension(stores), "store_id", "left"))
    return joined.select(
        "order_id", "customer_id", "customer_name", "current_loyalty_tier", "store_id", "store_name", "region",
        "order_date", "status", F.col("channel").alias("order_channel"), "store_channel",
    )


def order_item_rollup(priced: DataFrame) -> DataFrame:
    """Per order over valid lines: line count, gross and net sums (NULL nets skipped)."""
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("valid_item_count"),
        F.sum("gross_amount").alias("order_gross_amount"),
        F.sum("net_amount").alias("order_net_amount"),
    )


def order_return_rollup(returns: DataFrame) -> DataFrame:
    """Per order over matched returns only: return count and refund sum."""
    return (returns.where(~F.col("is_orphaned"))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("return_count"), F.sum("refund_amount").alias("total_refund_amount")))


def payment_projection(payments: DataFrame) -> DataFrame:
    """Order key, amount and settlement checks of each payment."""
    return payments.select("order_id", F.col("amount").alias("payment_amount"),
                           "is_valid_settlement_sequence", "settlement_lag_days")


def zero_fill(cols: list[str] | tuple[str, ...]) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c), F.lit(0)) for c in cols}


def order_totals(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """Orders, each once, with valid-line totals; count and net are 0 without lines."""
    return (orders.join(order_item_rollup(priced), "order_id", "left")
            .withColumns(zero_fill(("valid_item_count", "order_net_amount"))))


FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "customer_name", "current_loyalty_tier", "store_id", "store_name", "region",
    "order_date", "status", "order_channel", "store_channel", "valid_item_count", "order_gross_amount",
    "order_net_amount", "payment_amount", "is_valid_settlement_sequence", "settlement_lag_days",
    "return_count", "total_refund_amount",
)


def fct_orders_from_versions(latest_orders: DataFrame, current_customers: DataFrame, stores: DataFrame,
                             priced: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """The order fact built from the latest order versions, same rows as :func:`fct_orders`.

    The three ``order_id`` joins run first, while the latest versions are still hash-partitioned
    by ``order_id`` from their own aggregate and the rollups arrive partitioned the same way, so
    none of those joins moves the order rows; only the customer and store enrichment follows.
    """
    per_order = (latest_orders
                 .join(order_item_rollup(priced), "order_id", "left")
                 .join(payment_projection(payments), "order_id", "left")
                 .join(order_return_rollup(returns), "order_id", "left"))
    enriched = (per_order
                .join(customer_dimension(current_customers), "customer_id", "left")
                .join(store_dimension(stores), "store_id", "left")
                .withColumn("order_channel", F.col("channel")))
    return _fact_projection(enriched.withColumns(
        zero_fill(("valid_item_count", "order_net_amount", "return_count", "total_refund_amount"))))


def _fact_projection(fact: DataFrame) -> DataFrame:
    return fact.select(
        *[F.col(c) for c in FCT_ORDERS_COLUMNS[:11]],
        F.col("valid_item_count").cast("bigint").alias("valid_item_count"),
        F.col("order_gross_amount").cast("double").alias("order_gross_amount"),
        F.col("order_net_amount").cast("double").alias("order_net_amount"),
        "payment_amount", "is_valid_settlement_sequence", "settlement_lag_days",
        F.col("return_count").cast("bigint").alias("return_count"),
        F.col("total_refund_amount").cast("double").alias("total_refund_amount"),
    )


def fct_orders(enriched: DataFrame, priced: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """Order-grain fact: one row per order and payment (one row with NULL payment columns if none).

    Gross stays NULL for an order without valid lines; counts, net and refunds become 0.
    """
    fact = (enriched
            .join(order_item_rollup(priced), "order_id", "left")
            .join(payment_projection(payments), "order_id", "left")
            .join(order_return_rollup(returns), "order_id", "left")
            .withColumns(zero_fill(("valid_item_count", "order_net_amount", "return_count", "total_refund_amount"))))
    return _fact_projection(fact)
