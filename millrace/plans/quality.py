"""Data-quality reports over the raw extracts and the derived tables, returned as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalized_or
from millrace.operators import checks, history as hist
from millrace.plans.layers import model
from millrace.plans.runs import dq_summary as dq_summary_of
from millrace.session import configure
from millrace.sources.raw import RAW_TABLES, raw_schema, read_raw_as_is


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table, repeated rows included."""
    return checks.table_row_counts(model(spark, source_dir).raw.items())


def invalid_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid, undecidable and all distinct order lines."""
    return checks.invalid_line_count(model(spark, source_dir).order_items_validated)


def bad_settlement_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments settled before they were made, unchecked ones, and all payments."""
    return checks.bad_settlement_count(model(spark, source_dir).payments_validated)


def orphan_return_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns of unknown orders beside all returns."""
    return checks.orphan_return_count(model(spark, source_dir).returns_matched)


def negative_total_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and orders whose net total is negative."""
    return checks.negative_total_count(model(spark, source_dir).fct_orders)


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the order fact has as many rows as the enriched orders."""
    m = model(spark, source_dir)
    return checks.row_count_reconciliation(m.orders_enriched, m.fct_orders)


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and multi-version keys per raw table."""
    return checks.raw_duplicate_rows(model(spark, source_dir).raw.items())


def null_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of NULLs in every column of every raw table."""
    return checks.null_rate_report(model(spark, source_dir).raw.items())


def unparseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present raw date values that fit none of the accepted formats."""
    return checks.unparseable_dates(model(spark, source_dir).raw.items())


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw file's columns against the declared schema (file metadata only)."""
    spark = configure(spark)
    rows = []
    for table in RAW_TABLES:
        rows.extend(checks.schema_check(table, raw_schema(table), read_raw_as_is(spark, source_dir, table).schema))
    return spark.createDataFrame(rows, checks.SCHEMA_CHECK_COLUMNS)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling foreign keys of every relation between the raw tables."""
    raw = model(spark, source_dir).raw

    def keys(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("_pk"))

    relations = [
        ("shop_orders.customer_id->customer_extracts", raw.shop_orders, "customer_id", keys(raw.customer_extracts, "customer_id")),
        ("shop_orders.store_id->stores", raw.shop_orders, "store_id", keys(raw.stores, "store_id")),
        ("order_lines.order_id->shop_orders", raw.order_lines, "order_id", keys(raw.shop_orders, "order_id")),
        ("payments.order_id->shop_orders", raw.payments, "order_id", keys(raw.shop_orders, "order_id")),
        ("order_returns.order_id->shop_orders", raw.order_returns, "order_id", keys(raw.shop_orders, "order_id")),
        ("order_lines.product_id->product_extracts", raw.order_lines, "product_id", keys(raw.product_extracts, "product_id")),
    ]
    return checks.union_all([checks.referential_integrity(n, c, k, p) for n, c, k, p in relations])


def dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All quality figures of one run, appended with the run time to a check history."""
    from millrace.plans.layers import new_warehouse

    m = model(spark, source_dir)
    figures = dq_summary_of(
        validated=m.order_items_validated, payments=m.payments_validated, returns=m.returns_matched,
        enriched=m.orders_enriched, fact=m.fct_orders, customers_history=m.customers_history,
        products_history=m.products_history, raw_tables=m.raw.items(),
    )
    wh = new_warehouse(spark)
    wh.append(figures.withColumn("run_at", F.lit(m.run_ts).cast("timestamp")), "audit", "dq_history")
    return wh.read("audit", "dq_history").where(F.col("run_at") == F.lit(m.run_ts).cast("timestamp")).drop("run_at")


def scd2_duplicate_current_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of either history that do not have exactly one open version."""
    m = model(spark, source_dir)
    return (hist.keys_without_one_open_row(m.customers_history, hist.CUSTOMER_HISTORY)
            .unionByName(hist.keys_without_one_open_row(m.products_history, hist.PRODUCT_HISTORY)))


def _extract_ids(df: DataFrame) -> list[int]:
    # A handful of extract ids reach the driver.
    return sorted(r[0] for r in df.select("extract_id").distinct().collect())


def scd2_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer key at each extract: new, changed, unchanged or absent."""
    bronze = model(spark, source_dir).bronze("customers")
    return hist.change_types_by_snapshot(bronze, hist.CUSTOMER_HISTORY, _extract_ids(bronze))


def scd2_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each extract did to each history, and its size right after."""
    m = model(spark, source_dir)
    out = []
    for name, spec in (("customers", hist.CUSTOMER_HISTORY), ("products", hist.PRODUCT_HISTORY)):
        bronze = m.bronze(name)
        out.append(hist.version_counts(hist.change_types_by_snapshot(bronze, spec, _extract_ids(bronze)), spec))
    return checks.union_all(out)


def scd2_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of each customer record's tracked attributes, plain and NULL-position-aware."""
    from millrace.functions.hashing import null_safe_row_hash, row_hash

    tracked = hist.CUSTOMER_HISTORY.tracked
    rows = model(spark, source_dir).raw.customer_extracts.select("customer_id", "extract_id", *tracked).distinct()
    return rows.select("customer_id", "extract_id", row_hash(tracked).alias("scd_hash"),
                       null_safe_row_hash(tracked).alias("null_safe_hash"))


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten bronze payments by payment id (a distributed top-k, not a full sort)."""
    return model(spark, source_dir).bronze("payments").orderBy("payment_id", "landed_at").limit(10)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late rows land after their business event, per table and event day."""
    m = model(spark, source_dir)
    parts = []
    for table, bronze_name, event in (("shop_orders", "orders", "order_date"), ("payments", "payments", "payment_date"),
                                      ("order_returns", "returns", "return_date")):
        b = m.bronze(bronze_name).where(F.col(event).isNotNull())
        hours = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col(event))) / F.lit(3_600_000_000.0)
        parts.append(b.groupBy(F.to_date(event).alias("event_day")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(hours > 24).cast("bigint").alias("late_rows"),
            F.max(hours).cast("double").alias("max_lateness_hours"),
        ).select(F.lit(table).alias("table_name"), "event_day", "rows", "late_rows", "max_lateness_hours"))
    return checks.union_all(parts)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every defect of a line, payment or return as ``(table_name, row_id, reason)``, written to quarantine."""
    from millrace.operators.quarantine import quarantine_rows
    from millrace.plans.layers import new_warehouse

    m = model(spark, source_dir)
    q = quarantine_rows(m.order_items_validated, m.raw.shop_orders, m.payments_validated, m.returns_matched)
    wh = new_warehouse(spark)
    wh.overwrite(q, "quarantine", "invalid_rows")
    return wh.read("quarantine", "invalid_rows")


def payment_order_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not add up to the net value of their valid lines."""
    m = model(spark, source_dir)
    paid = m.payments_validated.groupBy("order_id").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid_amount"))
    j = m.order_totals.select("order_id", "order_net_amount").join(paid, "order_id", "inner")
    return (j.select("order_id", F.col("order_net_amount").cast("double"), F.col("paid_amount").cast("double"),
                     (F.col("paid_amount") - F.col("order_net_amount")).cast("double").alias("difference"))
            .where(F.abs("difference") > 0.01))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers sharing an email once case and surrounding blanks are ignored."""
    from millrace.functions.text import normalized

    current = hist.current_rows(model(spark, source_dir).customers_history)
    e = current.where(F.col("email").isNotNull()).select(normalized("email").alias("normalized_email"), "customer_id")
    g = e.groupBy("normalized_email").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return (g.select("normalized_email", F.size("customer_ids").cast("bigint").alias("customer_count"), "customer_ids")
            .where(F.col("customer_count") >= 2))




def extract_drift(bronze: DataFrame, spec: hist.HistorySpec, extract_ids: list[int]) -> DataFrame:
    """Per extract after the first and tracked attribute: keys whose value changed since the
    previous extract, and keys that appeared in or vanished from it (NULLs compare equal)."""
    order = spec.order_col
    rows = hist.snapshot_rows(bronze, spec).select(spec.key, order, *spec.tracked)
    ids = sorted(extract_ids)
    # Which extract follows which: one row per extract, a proven-small table.
    follows = bronze.sparkSession.createDataFrame(list(zip(ids[:-1], ids[1:])), f"_prev INT, {order} INT")
    previous = rows.withColumnRenamed(order, "_prev").join(F.broadcast(follows), "_prev").drop("_prev")
    current = rows.where(F.col(order) > F.lit(ids[0]))
    old = previous.select(spec.key, order, *[F.col(c).alias(f"_old_{c}") for c in spec.tracked], F.lit(True).alias("_was"))
    new = current.select(spec.key, order, *spec.tracked, F.lit(True).alias("_is"))
    pairs = new.join(old, [spec.key, order], "full_outer")
    both = F.col("_was").isNotNull() & F.col("_is").isNotNull()
    per = pairs.groupBy(order).agg(
        F.count_if(F.col("_is").isNotNull() & F.col("_was").isNull()).cast("bigint").alias("appeared_keys"),
        F.count_if(F.col("_was").isNotNull() & F.col("_is").isNull()).cast("bigint").alias("vanished_keys"),
        *[F.count_if(both & ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).cast("bigint").alias(f"_changed_{c}")
          for c in spec.tracked])
    attrs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"_changed_{c}").alias("changed_keys"))
                      for c in spec.tracked])
    return per.select(F.lit(spec.entity).alias("entity"), F.col(order).cast("int").alias(order), F.inline(attrs),
                      "appeared_keys", "vanished_keys")


def extract_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customer and product extracts drift: changed values per attribute, appearing and vanishing keys."""
    m = model(spark, source_dir)
    out = []
    for name, spec in (("customers", hist.CUSTOMER_HISTORY), ("products", hist.PRODUCT_HISTORY)):
        bronze = m.bronze(name)
        out.append(extract_drift(bronze, spec, _extract_ids(bronze)))
    return checks.union_all(out)


def discount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and landing month: distinct lines whose discount is missing, a whole percentage
    (5 to 20) typed where a fraction belongs, or otherwise outside 0..1; only groups with an anomaly."""
    lines = model(spark, source_dir).raw.order_lines.distinct()
    d = F.col("discount")
    percent_like = (d >= 5) & (d <= 20) & (d == F.floor(d))
    per = lines.groupBy("product_id", F.trunc("landed_at", "month").alias("landed_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(d.isNull()).cast("bigint").alias("null_discounts"),
        F.count_if(((d < 0) | (d > 1)) & ~percent_like).cast("bigint").alias("out_of_range_discounts"),
        F.count_if(percent_like).cast("bigint").alias("percent_like_discounts"),
    )
    return per.where("null_discounts + out_of_range_discounts + percent_like_discounts > 0")


def return_window_breaches(spark: SparkSession, source_dir: str, window_days: int = 60) -> DataFrame:
    """Per reason and return month: matched returns, those dated more than ``window_days`` after
    their order, those that cannot be checked (a date missing), and the largest gap in days."""
    m = model(spark, source_dir)
    orders = m.orders_latest.select("order_id", "order_date")
    r = m.returns_matched.where(~F.col("is_orphaned")).join(orders, "order_id", "left")
    days = (F.unix_micros("return_date") - F.unix_micros("order_date")) / F.lit(86_400_000_000.0)
    return r.groupBy(normalized_or("reason").alias("reason"), F.trunc("return_date", "month").alias("return_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("returns"),
        F.count_if(days > window_days).cast("bigint").alias("breaches"),
        F.count_if(days.isNull()).cast("bigint").alias("unchecked"),
        F.max(days).cast("double").alias("max_days_after_order"),
    )
