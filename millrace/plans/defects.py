"""Defect-injection jobs over the raw extracts (see :mod:`millrace.operators.defects`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import defects
from millrace.plans.layers import model

DEFAULT_SEED = 42


def inject_nulls(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, email_rate: float = 0.03,
                 tier_rate: float = 0.08) -> DataFrame:
    """Customer extracts with a repeatable share of emails and tiers blanked."""
    raw = model(spark, source_dir).raw.customer_extracts
    return defects.inject_nulls(raw, "customer_id", {"email": (seed, email_rate), "loyalty_tier": (seed + 1, tier_rate)})


def inject_mixed_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's parsed date rendered back as text in one of the three source layouts."""
    latest = model(spark, source_dir).orders_latest.select("order_id", "order_date")
    return defects.inject_mixed_date_formats(latest, "order_date", "order_id", "order_date_text")


def _distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).raw.order_lines.distinct()


def inject_sign_flips(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, rate: float = 0.02) -> DataFrame:
    """Distinct order lines with a repeatable share of quantities and prices negated."""
    return defects.inject_sign_flips(_distinct_lines(spark, source_dir), "order_item_id",
                                     {"quantity": (seed, rate), "unit_price": (seed + 1, rate)})


def inject_orphan_keys(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, rate: float = 0.02,
                       sentinel: int = -1) -> DataFrame:
    """Distinct order lines with a repeatable share pointed at a product that does not exist."""
    return defects.inject_orphan_keys(_distinct_lines(spark, source_dir), "order_item_id", "product_id", seed, rate,
                                      sentinel)


def inject_sequence_violations(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED,
                               rate: float = 0.05) -> DataFrame:
    """Validated payments with a repeatable share settled before they were made."""
    p = model(spark, source_dir).payments_validated.select("payment_id", "payment_date", "settle_date")
    return defects.inject_sequence_violations(p, "payment_id", seed, rate)
