"""Predictive jobs over the modelled tables: segments, return risk, churn and weekly demand.

Features are built with DataFrame aggregations over the silver and gold tables; models are Spark ML
estimators trained on the cluster. Train and test rows are split by a hash of the entity key, so
the split is repeatable and independent of partitioning. Every job returns one row per scored
entity (or per forecast week) with the split it belongs to, so held-out quality can be measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalized_or
from millrace.operators import history as hist, modeling
from millrace.plans.layers import model
from millrace.plans.recommendations import stored

DAY_MICROS = 86_400_000_000.0


def held_out(key: str | Column, share: float = 0.2, seed: int = 7) -> Column:
    """True for a repeatable ``share`` of keys, chosen by hash."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1000)) < F.lit(int(share * 1000))


def _customer_features(m, until: Column | None = None) -> DataFrame:
    """Per customer: last order, orders, net spend, returns and refunds, all before ``until`` if given."""
    orders = m.order_totals.where(F.col("order_date").isNotNull())
    returns = m.returns_matched
    if until is not None:
        orders = orders.where(F.col("order_date") < until)
        returns = returns.where(F.col("return_date") < until)
    per_order = (orders.join(modeling.order_return_rollup(returns), "order_id", "left")
                 .withColumns(modeling.zero_fill(("return_count", "total_refund_amount"))))
    return per_order.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum("order_net_amount").cast("double").alias("net_amount"),
        F.sum("return_count").cast("double").alias("returns"),
        F.sum("total_refund_amount").cast("double").alias("refunds"),
    )


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Customers clustered by recency, frequency, spend and return behaviour (k-means on scaled features)."""
    m = model(spark, source_dir)
    feats = _customer_features(m)
    ref = feats.agg(F.max("last_order").alias("_ref"))
    ref_time = F.lit(ref.first()["_ref"]).cast("timestamp")
    feats = feats.withColumn("recency_days", (F.unix_micros(ref_time) - F.unix_micros("last_order")) / F.lit(DAY_MICROS))
    cols = ["recency_days", "orders", "net_amount", "returns", "refunds"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    fitted = pipeline.fit(feats)
    out = fitted.transform(feats)
    return out.select("customer_id", F.col("segment").cast("int"), F.col("recency_days").cast("double"),
                      F.col("orders").cast("bigint"), "net_amount", F.col("returns").cast("bigint"), "refunds")


def _order_features(m) -> DataFrame:
    lines = m.order_items_priced.groupBy("order_id").agg(
        F.avg("discount").alias("avg_discount"), F.sum("quantity").cast("double").alias("units"),
        F.max("unit_price").alias("max_price"))
    returned = (m.returns_matched.where(~F.col("is_orphaned")).select("order_id").distinct()
                .withColumn("label", F.lit(1.0)))
    payments = m.payments_validated.groupBy("order_id").agg(F.max(normalized_or("payment_method")).alias("method"))
    orders = m.order_totals_by_store.join(modeling.customer_dimension(m.current_customers), "customer_id", "left")
    base = (orders.join(lines, "order_id", "left").join(returned, "order_id", "left")
            .join(payments, "order_id", "left"))
    return base.select(
        "order_id",
        F.coalesce("label", F.lit(0.0)).alias("label"),
        F.col("order_net_amount").cast("double").alias("net_amount"),
        F.col("valid_item_count").cast("double").alias("lines"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount"),
        F.coalesce("max_price", F.lit(0.0)).alias("max_price"),
        normalized_or("current_loyalty_tier", "none").alias("tier"),
        normalized_or("order_channel").alias("channel"),
        normalized_or("region").alias("region"),
        F.coalesce("method", F.lit("unknown")).alias("method"),
    )


def _classifier(numeric: list[str], categorical: list[str]) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"_{c}_i" for c in categorical], outputCols=[f"_{c}_v" for c in categorical],
                        handleInvalid="keep")
    assemble = VectorAssembler(inputCols=numeric + [f"_{c}_v" for c in categorical], outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, assemble, scale, lr])


def _score(df: DataFrame, key: str, numeric: list[str], categorical: list[str]) -> DataFrame:
    # Every stage of the classifier reads its input anew, so the features are computed once and stored.
    split = stored(df.withColumn("is_test", held_out(key)), "features")
    fitted = _classifier(numeric, categorical).fit(split.where(~F.col("is_test")))
    scored = fitted.transform(split)
    return scored.select(key, "label", vector_to_array("probability")[1].alias("score"),
                         F.when(F.col("is_test"), "test").otherwise("train").alias("split"))


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's modelled chance of a matched return (logistic regression on order, customer and line features)."""
    feats = _order_features(model(spark, source_dir))
    scored = _score(feats, "order_id", ["net_amount", "lines", "units", "avg_discount", "max_price"],
                    ["tier", "channel", "region", "method"])
    return scored.select("order_id", F.col("label").cast("int").alias("returned"),
                         F.col("score").cast("double").alias("return_probability"), "split")


CHURN_CUTOFF = dt.datetime(2025, 10, 1)


def customer_churn_model(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CHURN_CUTOFF,
                         horizon_months: int = 3) -> DataFrame:
    """For customers who ordered before ``cutoff``: the modelled chance of no order in the next quarter."""
    m = model(spark, source_dir)
    cut = F.lit(cutoff).cast("timestamp")
    feats = _customer_features(m, until=cut).withColumn(
        "recency_days", (F.unix_micros(cut) - F.unix_micros("last_order")) / F.lit(DAY_MICROS))
    # The chance of a quarter without orders falls with the customer's order rate, not with the count itself.
    feats = feats.withColumns({
        "log_orders": F.log1p("orders"),
        "orders_per_day": F.col("orders") / (1 + (F.unix_micros(cut) - F.unix_micros("first_order")) / F.lit(DAY_MICROS))})
    later = (m.order_totals.where((F.col("order_date") >= cut) & (F.col("order_date") < F.add_months(cut, horizon_months)))
             .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    in_force = (F.col("valid_from") < cut) & (F.col("is_current") | (F.col("valid_to") >= cut))
    tiers = (m.customers_history.where(in_force).groupBy("customer_id")
             .agg(F.max_by(normalized_or("loyalty_tier", "none"), F.struct("valid_from", "extract_id")).alias("tier")))
    data = (feats.join(later, "customer_id", "left").join(tiers, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .withColumn("tier", F.coalesce("tier", F.lit("none"))))
    scored = _score(data, "customer_id", ["recency_days", "log_orders", "orders_per_day"], ["tier"])
    return scored.select("customer_id", F.col("label").cast("int").alias("churned"),
                         F.col("score").cast("double").alias("churn_probability"), "split")


def weekly_units(m) -> DataFrame:
    """Units sold per product category and ISO week (Monday start) from valid lines of dated orders, whole weeks only."""
    cats = hist.current_rows(m.products_history).select("product_id", normalized_or("category").alias("category"))
    lines = (m.fct_order_items.join(m.orders_latest.select("order_id", "order_date"), "order_id")
             .where(F.col("order_date").isNotNull()).join(cats, "product_id", "left"))
    weekly = lines.groupBy(F.coalesce("category", F.lit("unknown")).alias("category"),
                           F.date_trunc("week", "order_date").cast("date").alias("week_start")).agg(
        F.sum("quantity").cast("double").alias("units"))
    # A week that the orders do not reach the end of would pass for a slump.
    last_day = m.orders_latest.agg(F.max(F.to_date("order_date"))).first()[0]
    return weekly.where(F.date_add("week_start", 6) <= F.lit(last_day))


def trend_forecast(weekly: DataFrame, horizon: int = 4, window_weeks: int | None = None) -> DataFrame:
    """Least-squares linear trend over each category's weeks, extended ``horizon`` weeks.

    All weeks from the first with sales count, or the last ``window_weeks`` if given.

    The fit uses closed-form sums, so it is one aggregation per category; weeks without sales count
    as zero units.
    """
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    window_weeks = window_weeks or ((last - first).days // 7 + 1 if last else 1)
    cats = weekly.select("category").distinct()
    # Dense calendar of the fitting window: each category times a fixed number of weeks.
    offsets = F.sequence(F.lit(1 - window_weeks), F.lit(0))
    grid = (cats.select("category", F.explode(offsets).alias("x"), F.lit(last).alias("_last"))
            .withColumn("week_start", F.date_add("_last", F.col("x") * 7)))
    series = grid.join(weekly, ["category", "week_start"], "left").withColumn("y", F.coalesce("units", F.lit(0.0)))
    fit = series.groupBy("category", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("category", "_last", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "category",
        F.date_add("_last", F.col("h") * 7).alias("week_start"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")).cast("double").alias("forecast_units"),
    )


def weekly_demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 4) -> DataFrame:
    """Units per category for the ``horizon`` weeks after the data ends, from a linear trend."""
    return trend_forecast(weekly_units(model(spark, source_dir)), horizon)


