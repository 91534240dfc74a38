"""Sales, customer and payment analytics over the silver and gold tables.

Grouping keys taken from hand-typed text (regions, channels, categories, methods, reasons) are
trimmed and lower-cased, with NULL reported as ``unknown``. Aggregates rely on partial
(map-side) aggregation, so a hot key such as the guest customer or the carrier bag is combined
inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import normalized_or
from millrace.operators import baskets, graph, history as hist, modeling, ranking
from millrace.plans.layers import model
from millrace.session import configure

DAY_MICROS = 86_400_000_000.0


def _dated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).orders_latest.where(F.col("order_date").isNotNull())


def days_between_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap in days between each customer's consecutive orders."""
    orders = _dated_orders(spark, source_dir).select("customer_id", "order_id", "order_date")
    chunked = ranking.range_chunks(orders, ["customer_id", "order_date", "order_id"])
    lagged = ranking.chunked_lag(chunked, "customer_id", F.col("_chunk"), ["order_date", "order_id"],
                                 ["order_id", "order_date"])
    gap = (F.unix_micros("order_date") - F.unix_micros("prev_order_date")) / F.lit(DAY_MICROS)
    return lagged.select("customer_id", "order_id", "order_date",
                         F.col("prev_order_id").alias("previous_order_id"),
                         F.col("prev_order_date").alias("previous_order_date"),
                         gap.cast("double").alias("gap_days"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts by first order, and how many members order in each later month."""
    orders = _dated_orders(spark, source_dir)
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    per = (active.join(cohorts, "customer_id")
           .groupBy("cohort_month", offset.alias("month_offset"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers")))
    return (per.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


RFM_REFERENCE_TIME = dt.datetime(2026, 1, 1)


def rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.datetime = RFM_REFERENCE_TIME) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best) for every ordering customer."""
    m = model(spark, source_dir)
    orders = m.order_totals.where(F.col("order_date").isNotNull())
    ref = F.lit(as_of).cast("timestamp")
    per = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.sum("order_net_amount").cast("double").alias("monetary"),
    ).select("customer_id",
             F.floor((F.unix_micros(ref) - F.unix_micros("_last")) / F.lit(DAY_MICROS)).cast("int").alias("recency_days"),
             "frequency", "monetary").checkpoint(eager=True)
    cid = F.col("customer_id").asc()
    scored = ranking.ntile_scores(per, [F.col("recency_days").desc(), cid], 5, "r_score")
    scored = ranking.ntile_scores(scored, [F.col("frequency").asc(), cid], 5, "f_score")
    scored = ranking.ntile_scores(scored, [F.col("monetary").asc(), cid], 5, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two products are bought in the same order (pairs in at least two baskets)."""
    return baskets.pair_counts(baskets.baskets(model(spark, source_dir).fct_order_items), 2)


def basket_association_rules(spark: SparkSession, source_dir: str, min_support: float = 0.001,
                             min_confidence: float = 0.1) -> DataFrame:
    """Frequent product sets and single-consequent rules mined from order baskets."""
    return baskets.association_rules(baskets.baskets(model(spark, source_dir).fct_order_items), min_support,
                                     min_confidence)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked, transitively, by an email they shared at any time."""
    from millrace.functions.text import normalized

    raw = model(spark, source_dir).raw.customer_extracts
    links = raw.select("customer_id", normalized("email").alias("email_key"))
    comp = graph.connected_components(raw.select("customer_id"), links, "customer_id", "email_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comp.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def settlement_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of settlement lag per payment method."""
    p = model(spark, source_dir).payments_validated.where(F.col("settlement_lag_days").isNotNull())
    q = F.percentile_approx("settlement_lag_days", [0.5, 0.9, 0.99], 10000)
    per = p.groupBy(normalized_or("payment_method").alias("method")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), q.alias("_q"))
    return per.select("method", "payments", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and approximate distinct customers per store and month (HyperLogLog++)."""
    o = _dated_orders(spark, source_dir)
    return o.groupBy("store_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_id", rsd=0.01).cast("bigint").alias("approx_customers"),
    )


def approx_order_value_quantiles_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order net value per store region."""
    t = model(spark, source_dir).order_totals_by_store
    per = t.groupBy(normalized_or("region").alias("region")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("order_net_amount", [0.5, 0.95], 10000).alias("_q"))
    return per.select("region", "orders", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"))


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    The lines are read once: one aggregation per product (map-side combined, the NULL product
    included so that the counts add up to all lines) is checkpointed, and both the total and the
    heavy products come from that small result. The same aggregation runs unchanged as a
    streaming count.
    """
    from millrace.session import checkpoint_root

    checkpoint_root(configure(spark))
    lines = model(spark, source_dir).raw.order_lines
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_lines")).checkpoint(eager=True)
    # One number for the driver: the total line count.
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.where(F.col("product_id").isNotNull() & (F.col("approx_lines") >= F.lit(share * total)))


def _lines_with_orders(spark: SparkSession, source_dir: str) -> tuple:
    m = model(spark, source_dir)
    return m, m.fct_order_items.join(m.orders_latest.select("order_id", "order_date", "store_id"), "order_id")


def daily_revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, gross and net sales per day and store from valid lines."""
    _, lines = _lines_with_orders(spark, source_dir)
    return lines.groupBy(F.to_date("order_date").alias("order_day"), "store_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("gross_amount").cast("double").alias("gross_amount"),
        F.sum("net_amount").cast("double").alias("net_amount"),
    )


def _product_categories(m) -> DataFrame:
    return hist.current_rows(m.products_history).select("product_id", normalized_or("category").alias("category"))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and net sales per product category and month."""
    m, lines = _lines_with_orders(spark, source_dir)
    dated = lines.where(F.col("order_date").isNotNull()).join(_product_categories(m), "product_id", "left")
    return dated.groupBy(F.trunc("order_date", "month").alias("order_month"),
                         F.coalesce("category", F.lit("unknown")).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_amount").cast("double").alias("net_amount"),
    )


def region_channel_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by region and order channel with every subtotal and the grand total."""
    t = model(spark, source_dir).order_totals_by_store
    keyed = t.select(normalized_or("region").alias("region"),
                     F.lower(F.regexp_replace("order_channel", r"^\s+|\s+$", "")).alias("order_channel"),
                     "order_net_amount")
    cube = keyed.cube("region", "order_channel").agg(
        F.grouping("region").alias("_gr"), F.grouping("order_channel").alias("_gc"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("order_net_amount").cast("double").alias("net_amount"))
    return cube.select("region", "order_channel", (F.col("_gr") == 1).alias("region_total"),
                       (F.col("_gc") == 1).alias("channel_total"), "orders", "net_amount")


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, first and last order, net spend and returns."""
    m = model(spark, source_dir)
    per_order = (m.order_totals.join(modeling.order_return_rollup(m.returns_matched), "order_id", "left")
                 .withColumns(modeling.zero_fill(("return_count", "total_refund_amount"))))
    return per_order.groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("order_net_amount").cast("double").alias("net_amount"),
        F.sum("return_count").cast("bigint").alias("return_count"),
        F.sum("total_refund_amount").cast("double").alias("refund_amount"),
    )


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders containing a category that had a matched return."""
    m = model(spark, source_dir)
    cat_orders = (m.fct_order_items.join(_product_categories(m), "product_id", "left")
                  .select(F.coalesce("category", F.lit("unknown")).alias("category"), "order_id").distinct())
    returned = (m.returns_matched.where(~F.col("is_orphaned")).select("order_id").distinct()
                .withColumn("_returned", F.lit(True)))
    j = cat_orders.join(returned, "order_id", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("_returned").isNotNull()).cast("bigint").alias("returned_orders"),
    ).withColumn("return_rate", (F.col("returned_orders") / F.col("orders")).cast("double"))


def refund_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched returns and refunds per stated reason, with each reason's share."""
    r = model(spark, source_dir).returns_matched.where(~F.col("is_orphaned"))
    per = r.groupBy(normalized_or("reason").alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("returns"),
        F.coalesce(F.sum("refund_amount"), F.lit(0.0)).cast("double").alias("refund_amount"))
    # One row per reason: the share's window spans a handful of rows.
    return per.withColumn("share", (F.col("returns") / F.sum("returns").over(Window.partitionBy())).cast("double"))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payments, amounts, negative payments and early settlements per method."""
    p = model(spark, source_dir).payments_validated
    return p.groupBy(F.trunc("payment_date", "month").alias("payment_month"),
                     normalized_or("payment_method").alias("method")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("double").alias("amount"),
        F.count_if(F.col("amount") < 0).cast("bigint").alias("negative_payments"),
        F.count_if(~F.col("is_valid_settlement_sequence")).cast("bigint").alias("early_settlements"),
    )


def top_products_by_net(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net sales, ties at the cut kept."""
    m = model(spark, source_dir)
    per = m.fct_order_items.groupBy("product_id").agg(F.sum("net_amount").cast("double").alias("net_amount"))
    top = ranking.top_k_with_ties(per, [], "net_amount", k, "product_id")
    names = hist.current_rows(m.products_history).select("product_id", "product_name")
    return top.join(names, "product_id", "left").select("product_id", "product_name", "net_amount", "rank")


def top_customers_per_region(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with the highest net spend in each store region, ties kept."""
    m = model(spark, source_dir)
    per = m.order_totals_by_store.groupBy(normalized_or("region").alias("region"), "customer_id").agg(
        F.sum("order_net_amount").cast("double").alias("net_amount"))
    top = ranking.top_k_with_ties(per, ["region"], "net_amount", k, "customer_id")
    top = top.join(modeling.customer_dimension(m.current_customers), "customer_id", "left")
    return top.select("region", "customer_id", "customer_name", "net_amount", "rank")


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's orders in time order with cumulative net spend."""
    t = model(spark, source_dir).order_totals.where(F.col("order_date").isNotNull())
    orders = t.select("customer_id", "order_id", "order_date", F.col("order_net_amount").cast("double"))
    chunked = ranking.range_chunks(orders, ["customer_id", "order_date", "order_id"])
    run = ranking.chunked_running_sum(chunked, "customer_id", F.col("_chunk"), ["order_date", "order_id"],
                                      "order_net_amount")
    return run.select("customer_id", "order_id", "order_date", "order_net_amount",
                      F.col("running_order_net_amount").cast("double").alias("running_net"),
                      F.col("seq").alias("order_seq"))


def payment_amount_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Payments more than ``threshold`` population standard deviations from their method's mean."""
    p = (model(spark, source_dir).payments_validated.where(F.col("amount").isNotNull())
         .select("payment_id", normalized_or("payment_method").alias("method"), "amount"))
    stats = p.groupBy("method").agg(F.avg("amount").alias("_mean"), F.stddev_pop("amount").alias("_std"))
    j = p.join(stats, "method").where(F.col("_std") > 0)
    z = (F.col("amount") - F.col("_mean")) / F.col("_std")
    return j.select("payment_id", "method", "amount", z.cast("double").alias("z_score")).where(F.abs("z_score") > threshold)


def line_sample_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of validated lines, with each line's product category.

    Each line is kept by a hash of its id and the seed, so the sample does not depend on how the
    table is partitioned and the same seed always draws the same lines.
    """
    m = model(spark, source_dir)
    lines = m.order_items_validated.join(_product_categories(m), "product_id", "left")
    draw = F.pmod(F.xxhash64(F.col("order_item_id"), F.lit(seed)), F.lit(1_000_000))
    kept = lines.where(draw < F.lit(int(round(fraction * 1_000_000))))
    category = F.when(F.col("is_orphaned_product"), F.lit("unknown")).otherwise(F.coalesce("category", F.lit("unknown")))
    return kept.select(category.alias("category"), "order_item_id", "order_id", "product_id", "quantity", "unit_price",
                       "is_valid")


def loyalty_tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of moves between loyalty tiers from one customer version to the next."""
    h = model(spark, source_dir).customers_history
    w = Window.partitionBy("customer_id").orderBy("extract_id")
    tier = normalized_or("loyalty_tier", "none")
    pairs = h.select(F.lag(tier).over(w).alias("from_tier"), tier.alias("to_tier")).where(F.col("from_tier").isNotNull())
    return pairs.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product price version with the previous version's price and the relative change."""
    h = model(spark, source_dir).products_history
    w = Window.partitionBy("product_id").orderBy("extract_id")
    prev = F.lag("unit_price").over(w)
    return h.select("product_id", "extract_id", "valid_from", "unit_price", prev.alias("previous_price")).withColumn(
        "price_change",
        F.when(F.col("previous_price") != 0,
               (F.col("unit_price") - F.col("previous_price")) / F.col("previous_price")).cast("double"))


def point_in_time_loyalty_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer's tier at order time (an as-of join) and the current tier."""
    m = model(spark, source_dir)
    orders = m.orders_latest.select("order_id", "customer_id", "order_date")
    versions = m.customers_history.select(
        F.col("customer_id").alias("_cid"), "loyalty_tier", "valid_from", "valid_to", "is_current", "extract_id")
    in_force = ((F.col("_cid") == F.col("customer_id")) & (F.col("valid_from") <= F.col("order_date"))
                & (F.col("is_current") | (F.col("order_date") < F.col("valid_to"))))
    matched = orders.join(versions, in_force, "left")
    best = matched.groupBy("order_id", "customer_id", "order_date").agg(
        F.max_by("loyalty_tier", F.struct("valid_from", "extract_id")).alias("tier_at_order"))
    current = hist.current_rows(m.customers_history).select("customer_id", F.col("loyalty_tier").alias("current_tier"))
    return best.join(current, "customer_id", "left").select("order_id", "customer_id", "order_date", "tier_at_order",
                                                             "current_tier")


def payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per order, so split payments no longer multiply order rows."""
    p = model(spark, source_dir).payments_validated
    seq = F.col("is_valid_settlement_sequence")
    return p.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
        F.sum("amount").cast("double").alias("paid_amount"),
        F.min("payment_date").alias("first_payment_date"),
        F.when(F.count_if(~seq) > 0, F.lit(False)).when(F.count_if(seq) == F.count(F.lit(1)), F.lit(True))
        .alias("all_settled_in_sequence"),
    )


def order_status_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status change of every order, in landing order, with the hours since the previous change.

    An order's distinct header rows are ordered by ``landed_at`` (then status); a row opens a new
    step when its status differs from the row before it. Both passes over an order's rows run per
    range-partition chunk and are stitched across chunks, so an order with any number of rows is
    spread over many tasks.
    """
    rows = model(spark, source_dir).raw.shop_orders.select("order_id", "status", "landed_at").distinct()
    order = ["landed_at", "status"]
    chunked = ranking.range_chunks(rows, ["order_id", *order])
    with_prev = ranking.chunked_lag(chunked, "order_id", F.col("_chunk"), order, ["status", "landed_at"])
    # The first row always opens a step; later rows open one when the status differs, NULLs equal.
    steps = with_prev.where(F.col("prev_landed_at").isNull() | ~F.col("prev_status").eqNullSafe(F.col("status")))
    steps = steps.select("order_id", "status", "landed_at", F.lit(1).alias("one"))
    step_chunks = ranking.range_chunks(steps, ["order_id", *order])
    numbered = ranking.chunked_running_sum(step_chunks, "order_id", F.col("_chunk"), order, "one")
    spaced = ranking.chunked_lag(ranking.range_chunks(numbered, ["order_id", *order]), "order_id", F.col("_chunk"),
                                 order, ["landed_at"])
    hours = (F.unix_micros("landed_at") - F.unix_micros("prev_landed_at")) / F.lit(3_600_000_000.0)
    return spaced.select("order_id", "status", F.col("landed_at").alias("changed_at"),
                         F.col("seq").cast("int").alias("change_seq"), hours.cast("double").alias("hours_since_previous"))


def store_channel_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: orders, and orders placed through another channel than the store's."""
    t = model(spark, source_dir).orders_enriched.where(F.col("order_date").isNotNull())
    differs = ~normalized_or("order_channel").eqNullSafe(normalized_or("store_channel"))
    known = F.col("store_channel").isNotNull()
    per = t.groupBy("store_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(known & differs).cast("bigint").alias("mismatched_orders"))
    return per.withColumn("mismatch_rate", (F.col("mismatched_orders") / F.col("orders")).cast("double"))
