"""The retail model: every bronze, silver and gold table of one run, derived lazily from raw.

:class:`RetailModel` only builds logical plans; nothing runs until a caller writes or collects.
Histories here are rebuilt from all extracts in one pass (see
:func:`millrace.operators.history.history_from_snapshots`), which gives the same rows as applying
the extracts one by one; the persisted, committed-per-extract histories are maintained by
:class:`millrace.plans.history.HistoryJob`.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import history as hist
from millrace.operators import modeling, validate
from millrace.operators.ingest import SPEC_BY_NAME, bronze_table, run_timestamp
from millrace.sources.raw import RawTables


class RetailModel:
    """Lazily derived tables of one run over the seven raw extracts."""

    def __init__(self, raw: RawTables, run_ts: dt.datetime | None = None,
                 customers_history: DataFrame | None = None, products_history: DataFrame | None = None):
        self.raw = raw
        self.run_ts = run_ts or run_timestamp()
        self._customers_history = customers_history
        self._products_history = products_history

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> "RetailModel":
        return cls(RawTables.load(spark, source_dir), run_ts)

    # bronze
    def bronze(self, name: str) -> DataFrame:
        spec = SPEC_BY_NAME[name]
        return bronze_table(self.raw.get(spec.source), spec, self.run_ts)

    # silver: histories
    @cached_property
    def customers_history(self) -> DataFrame:
        if self._customers_history is not None:
            return self._customers_history
        return hist.history_from_snapshots(self.bronze("customers"), hist.CUSTOMER_HISTORY)

    @cached_property
    def products_history(self) -> DataFrame:
        if self._products_history is not None:
            return self._products_history
        return hist.history_from_snapshots(self.bronze("products"), hist.PRODUCT_HISTORY)

    @property
    def current_customers(self) -> DataFrame:
        return hist.current_rows(self.customers_history)

    @property
    def current_products(self) -> DataFrame:
        return hist.current_rows(self.products_history)

    # silver: transactions
    @cached_property
    def orders_latest(self) -> DataFrame:
        return modeling.latest_order_versions(self.raw.shop_orders)

    @cached_property
    def order_items_validated(self) -> DataFrame:
        return validate.order_items_validated(self.bronze("order_items"), self.current_products)

    @cached_property
    def order_items_priced(self) -> DataFrame:
        return validate.order_items_priced(self.order_items_validated)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return modeling.orders_enriched(self.orders_latest, self.current_customers, self.raw.stores)

    @cached_property
    def payments_validated(self) -> DataFrame:
        return validate.payments_validated(self.bronze("payments"))

    @cached_property
    def returns_matched(self) -> DataFrame:
        return validate.returns_matched(self.bronze("returns"), self.raw.shop_orders)

    # gold
    @property
    def fct_order_items(self) -> DataFrame:
        return self.order_items_priced

    @cached_property
    def fct_orders(self) -> DataFrame:
        return modeling.fct_orders_from_versions(self.orders_latest, self.current_customers, self.raw.stores,
                                                 self.order_items_priced, self.payments_validated,
                                                 self.returns_matched)

    @cached_property
    def order_totals(self) -> DataFrame:
        """Each order once with ``valid_item_count`` and ``order_net_amount`` as in the fact."""
        orders = self.orders_latest.withColumnRenamed("channel", "order_channel")
        return modeling.order_totals(orders, self.order_items_priced)

    @cached_property
    def order_totals_by_store(self) -> DataFrame:
        """:attr:`order_totals` with the store's name, region and channel."""
        return self.order_totals.join(modeling.store_dimension(self.raw.stores), "store_id", "left")
