"""The order fact refreshed run by run, with a feed of the orders that each run added or changed.

A refresh stores the whole fact and the changes since the run before as one version with one commit. A run
that stops midway therefore leaves neither, and a run that is repeated after its commit adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.modeling import FCT_ORDERS_COLUMNS
from millrace.plans.layers import new_warehouse
from millrace.plans.retail import RetailModel
from millrace.session import configure
from millrace.sources.raw import RawTables
from millrace.sources.warehouse import VersionedTable

# Sums whose last digits depend on the order in which Spark adds; all fact rows of an order share them.
SUMS = ("order_gross_amount", "order_net_amount", "total_refund_amount")
TOLERANCE = 1e-6
QUARTERS = tuple(dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year, month in ((2025, 4), (2025, 7), (2025, 10), (2026, 1)))


def _order_digests(fact: DataFrame) -> DataFrame:
    """One row per order: its sums and a number for all its fact rows, whatever their order.

    The number adds up a hash of each row, so an order with very many payments is combined before the shuffle.
    """
    exact = [c for c in FCT_ORDERS_COLUMNS if c not in SUMS]
    # Hashes skip NULLs; which columns are NULL is therefore hashed too.
    row = F.xxhash64(*exact, *[F.isnull(c) for c in exact]).cast("decimal(20,0)")
    return fact.groupBy("order_id").agg(F.sum(row).alias("rows"), *[F.max(c).alias(c) for c in SUMS])


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) >= TOLERANCE, F.lit(True))


def changed_orders(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """(order_id, change_type, order_net_amount) of the orders whose fact rows in ``after`` differ from those in ``before``."""
    now = _order_digests(after)
    if before is None:
        return now.select("order_id", F.lit("added").alias("change_type"), "order_net_amount")
    joined = now.alias("a").join(_order_digests(before).alias("b"), "order_id", "left")
    changed = F.col("a.rows") != F.col("b.rows")
    for c in SUMS:
        changed = changed | _differs(F.col(f"a.{c}"), F.col(f"b.{c}"))
    kind = F.when(F.col("b.rows").isNull(), "added").when(changed, "changed")
    return joined.select("order_id", kind.alias("change_type"), F.col("a.order_net_amount")).where("change_type is not null")


def refresh_fact(table: VersionedTable, m: RetailModel, run_no: int) -> None:
    """Bring the fact in ``table`` up to date with ``m`` and add what changed to its feed, once per ``run_no``."""
    if run_no in table.applied_ids():
        return
    before = table.read(part="fact")
    version = (table.current_version() or 0) + 1
    rows = table.write_version(m.fct_orders, version, "fact")
    changes = changed_orders(before, table.read(version, "fact"))
    feed = table.write_segment(changes.select(F.lit(run_no).alias("run_no"), "*"), version, "changes")
    table.commit(version, run_no, rows, feed)


def fct_orders_change_feed(spark: SparkSession, source_dir: str, run_times: tuple[dt.datetime, ...] = QUARTERS) -> DataFrame:
    """Orders of the sales fact that each quarterly run added or changed; a last run knows all rows."""
    raw = RawTables.load(configure(spark), source_dir)
    table = new_warehouse(spark).history("gold", "fct_orders")
    for run_no, time in enumerate((*run_times, None), start=1):
        refresh_fact(table, RetailModel(raw if time is None else raw.known_at(time)), run_no)
    return table.read_segments("changes")
