"""Quarantine: one row per defect of a line, payment or return, with the reason.

The flagged silver tables keep every row; the quarantine table lists the defects for follow-up.
Each reason is one filter over an already distinct table, and the branches are unioned, so a row
with several defects appears once per defect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.checks import union_all


def _reasons(df: DataFrame, table: str, row_id: str, reasons: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons])
    return df.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"),
                     F.explode(F.array_compact(arr)).alias("reason"))


def quarantine_rows(validated: DataFrame, orders: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """``(table_name, row_id, reason)`` for every defect; distinct per triple."""
    order_keys = orders.select(F.col("order_id").alias("_ok")).distinct().withColumn("_known", F.lit(True))
    lines = validated.join(order_keys, validated["order_id"] == order_keys["_ok"], "left")
    line_rows = _reasons(lines, "order_items", "order_item_id", [
        ("negative_quantity", F.col("is_negative_quantity")),
        ("negative_price", F.col("is_negative_price")),
        ("orphaned_product", F.col("is_orphaned_product")),
        ("unknown_order", F.col("_known").isNull()),
        ("null_measure", F.col("quantity").isNull() | F.col("unit_price").isNull()),
    ])
    pay_rows = _reasons(payments, "payments", "payment_id", [
        ("settled_before_payment", ~F.col("is_valid_settlement_sequence")),
        ("nonpositive_amount", F.col("amount") <= 0),
        ("unparsed_date", F.col("payment_date").isNull() | F.col("settle_date").isNull()),
    ])
    ret_rows = _reasons(returns, "returns", "return_id", [("orphaned_order", F.col("is_orphaned"))])
    return union_all([line_rows, pay_rows, ret_rows]).distinct()
