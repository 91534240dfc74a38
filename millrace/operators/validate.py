"""Silver validation: flag defects on every row and keep the row.

Flags follow three-valued logic on purpose: a NULL measure gives a NULL flag, so a line with a
NULL quantity or price is neither valid nor counted as invalid unless another defect is set.
Existence checks join to the *distinct* parent keys, so a parent listed twice can never
duplicate a child row, and the adaptive planner broadcasts the key list when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nonpositive_flags() -> list[Column]:
    """``is_negative_quantity`` and ``is_negative_price``; zero counts as negative."""
    return [
        (F.col("quantity") <= 0).alias("is_negative_quantity"),
        (F.col("unit_price") <= 0).alias("is_negative_price"),
    ]


def validity_flag(*flags: str) -> Column:
    """True when none of ``flags`` is set, in three-valued logic."""
    out = None
    for f in flags:
        term = ~F.col(f)
        out = term if out is None else out & term
    return out


def validity_flag_of(*flags: Column) -> Column:
    """True when none of the flag expressions is true, in three-valued logic."""
    out = None
    for f in flags:
        out = ~f if out is None else out & ~f
    return out


def flag_missing_parent(child: DataFrame, child_key: str, parent_keys: DataFrame, parent_key: str,
                        flag: str) -> DataFrame:
    """Keep every child row and add ``flag``: true when its key is NULL or has no parent."""
    keys = parent_keys.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    marked = keys.withColumn("_present", F.lit(True))
    joined = child.join(marked, child[child_key] == marked["_parent_key"], "left")
    return joined.drop("_parent_key").withColumn(flag, F.col("_present").isNull()).drop("_present")


def order_items_validated(bronze_items: DataFrame, current_products: DataFrame) -> DataFrame:
    """Every distinct order line with three defect flags and ``is_valid``; no line is dropped."""
    # Repeats are found on the source columns; the load time is one value for the whole run.
    lines = bronze_items.dropDuplicates([c for c in bronze_items.columns if c != "_ingested_at"])
    flagged = flag_missing_parent(lines, "product_id", current_products, "product_id", "is_orphaned_product")
    return flagged.select(
        "product_id", "order_item_id", "order_id", "quantity", "unit_price", "discount", "landed_at", "_ingested_at",
        *nonpositive_flags(),
        "is_orphaned_product",
    ).withColumn("is_valid", validity_flag("is_negative_quantity", "is_negative_price", "is_orphaned_product"))


def valid_rows(df: DataFrame, flag: str = "is_valid") -> DataFrame:
    """Rows whose flag is true (false and NULL are left out)."""
    return df.where(F.col(flag))


def line_amounts(validated: DataFrame) -> DataFrame:
    """Gross and net amount from the line's own price; unrounded, NULL discount gives NULL net."""
    gross = F.col("quantity") * F.col("unit_price")
    return validated.withColumn("gross_amount", gross).withColumn(
        "net_amount", F.col("gross_amount") * (F.lit(1) - F.col("discount")))


def order_items_priced(validated: DataFrame) -> DataFrame:
    """Valid lines with gross and net amounts."""
    return line_amounts(valid_rows(validated))


def settlement_checks(payments: DataFrame) -> DataFrame:
    """Sequence flag (settled at or after payment, comparing instants) and lag in calendar days."""
    return payments.withColumns({
        "is_valid_settlement_sequence": F.col("settle_date") >= F.col("payment_date"),
        "settlement_lag_days": F.datediff(F.to_date("settle_date"), F.to_date("payment_date")).cast("int"),
    })


def payments_validated(bronze_payments: DataFrame) -> DataFrame:
    """Every distinct payment with its settlement checks; negative amounts are kept."""
    cols = ["payment_id", "order_id", "payment_date_raw", "settle_date_raw", "amount", "payment_method",
            "landed_at", "payment_date", "settle_date"]
    return settlement_checks(bronze_payments.select(*cols).distinct())


def returns_matched(bronze_returns: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Every distinct return with ``is_orphaned``: its order id is NULL or unknown."""
    cols = ["return_id", "order_id", "return_date_raw", "refund_amount", "reason", "landed_at", "return_date"]
    returns = bronze_returns.select(*cols).distinct()
    flagged = flag_missing_parent(returns, "order_id", order_keys, "order_id", "is_orphaned")
    return flagged.select(*cols, "is_orphaned")
