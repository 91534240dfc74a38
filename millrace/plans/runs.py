"""The medallion run: raw extracts to every bronze, silver and gold table, stage by stage.

Each stage reads what the previous stage *stored*, never a recomputed plan, so lineage is cut at
every layer and a failed stage stops the later ones (its exception propagates). Readers see the tables
of a whole run together once it has finished, and a run that stopped leaves them the earlier ones. Row counts and quality figures are read from the stored files (footer counts and
column-pruned aggregates), all tables of a stage in one job, rather than by recomputing the plans
that produced them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import checks, history as hist, modeling, validate
from millrace.operators.ingest import BRONZE_SPECS, bronze_table, run_timestamp
from millrace.plans.erasure import erased_customers, without_personal_data
from millrace.plans.history import HistoryJob
from millrace.sources.delimited import csv_header, read_csv
from millrace.sources.raw import RAW_TABLES, raw_schema, read_raw, read_raw_as_is
from millrace.sources.warehouse import Warehouse, figures_of

SILVER_HISTORIES = (("customers_scd2", "customers", hist.CUSTOMER_HISTORY),
                    ("products_scd2", "products", hist.PRODUCT_HISTORY))


class SchemaMismatch(ValueError):
    """A raw table does not match its declared schema; its ingest is stopped."""


class MedallionRun:
    """One run of the pipeline over the raw extracts in ``source_dir``, stored in ``warehouse``.

    The extracts are ``<table>.parquet`` or, with ``source_format="csv"``, folders ``<table>`` of
    headered CSV files. With ``known_before`` a run takes only rows that had landed before that time.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse, run_ts: dt.datetime | None = None,
                 source_format: str = "parquet", known_before: dt.datetime | None = None):
        if source_format not in ("parquet", "csv"):
            raise ValueError(f"source_format is parquet or csv, not {source_format!r}")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.source_format = source_format
        self.warehouse = warehouse
        self.known_before = known_before
        self.run_ts = run_ts or run_timestamp()
        self.written: list[tuple[str, str, int]] = []

    def _report(self, rows: list[tuple], ddl: str) -> DataFrame:
        return self.spark.createDataFrame(rows, ddl)

    def raw(self, table: str) -> DataFrame:
        """One raw extract with its declared schema."""
        if self.source_format == "csv":
            rows = read_csv(self.spark, f"{self.source_dir}/{table}", raw_schema(table))
        else:
            rows = read_raw(self.spark, self.source_dir, table)
        arrived = next((c for c in ("landed_at", "extracted_at") if c in rows.columns), None)
        if self.known_before is None or arrived is None:
            return rows
        return rows.where(F.col(arrived) < F.lit(self.known_before))

    # bronze
    def check_raw_schema(self, table: str) -> list[tuple]:
        if self.source_format == "csv":
            # A CSV file states names only; its values are read by the declared types.
            header = csv_header(self.spark, f"{self.source_dir}/{table}")
            if header != raw_schema(table).names:
                raise SchemaMismatch(f"{table}: header {header}")
            return checks.schema_check(table, raw_schema(table), raw_schema(table))
        rows = checks.schema_check(table, raw_schema(table), read_raw_as_is(self.spark, self.source_dir, table).schema)
        bad = [r for r in rows if r[4] != "ok"]
        if bad:
            raise SchemaMismatch(f"{table}: {bad}")
        return rows

    def bronze(self) -> DataFrame:
        """Land all seven raw tables; ``(table_name, source_rows, written_rows)``.

        Every raw table is checked against its declared schema before anything is written; the
        source and stored row counts of all tables are then taken in one job.
        """
        for spec in BRONZE_SPECS:
            self.check_raw_schema(spec.source)
        erased = erased_customers(self.warehouse)
        counted = []
        for spec in BRONZE_SPECS:
            raw = self.raw(spec.source)
            landed = bronze_table(raw, spec, self.run_ts)
            if spec.bronze_name == "customers" and erased is not None:
                landed = without_personal_data(landed, erased)
            self.warehouse.overwrite_unmeasured(landed, "bronze", spec.bronze_name)
            counted.append((f"source:{spec.bronze_name}", raw, {}))
            counted.append((f"stored:{spec.bronze_name}", self.warehouse.read("bronze", spec.bronze_name), {}))
        figures = figures_of(counted)
        report = []
        for spec in BRONZE_SPECS:
            written = figures[f"stored:{spec.bronze_name}"]["rows"]
            self.written.append(("bronze", spec.bronze_name, written))
            report.append((spec.bronze_name, figures[f"source:{spec.bronze_name}"]["rows"], written))
        return self._report(report, "table_name STRING, source_rows BIGINT, written_rows BIGINT")

    # silver histories
    def history_job(self, table: str, spec: hist.HistorySpec) -> HistoryJob:
        return HistoryJob(self.warehouse.scd2_history("silver", table), spec)

    def silver_scd2(self, on_stage=None) -> DataFrame:
        """Apply every pending extract to both histories; report their size and integrity."""
        report = []
        for table, bronze_name, spec in SILVER_HISTORIES:
            job = self.history_job(table, spec)
            job.run(self.warehouse.read("bronze", bronze_name), on_stage)
            self.warehouse.show_history("silver", table)
            history = job.current()
            per_key = history.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_v"),
                                                   F.count_if(F.col("is_current")).alias("_o"))
            fig = per_key.agg(F.sum("_v"), F.sum("_o"), F.count(F.lit(1)), F.count_if(F.col("_o") != 1)).first()
            self.written.append(("silver", table, int(fig[0] or 0)))
            report.append((table, int(fig[0] or 0), int(fig[1] or 0), int(fig[2]), int(fig[3])))
        return self._report(report, "table_name STRING, total_versions BIGINT, open_rows BIGINT, keys BIGINT, "
                                    "keys_without_one_open_row BIGINT")

    def current(self, table: str) -> DataFrame:
        history = self.warehouse.scd2_history("silver", table).read()
        if history is None:
            raise RuntimeError(f"silver.{table} has no committed version; run the history stage first")
        return hist.current_rows(history)

    # silver transforms
    def silver_transform(self) -> DataFrame:
        """Write the five validated, priced and enriched tables; report rows and flagged rows."""
        wh = self.warehouse
        validated = validate.order_items_validated(wh.read("bronze", "order_items"), self.current("products_scd2"))
        wh.overwrite_unmeasured(validated, "silver", "order_items_validated")
        wh.overwrite_unmeasured(validate.order_items_priced(wh.read("silver", "order_items_validated")), "silver",
                                "order_items_priced")
        latest = modeling.latest_order_versions(wh.read("bronze", "orders"), order_date_col="order_date_raw")
        enriched = modeling.orders_enriched(latest, self.current("customers_scd2"), wh.read("bronze", "stores"))
        wh.overwrite_unmeasured(enriched, "silver", "orders_enriched")
        wh.overwrite_unmeasured(validate.payments_validated(wh.read("bronze", "payments")), "silver", "payments_validated")
        wh.overwrite_unmeasured(validate.returns_matched(wh.read("bronze", "returns"), wh.read("bronze", "orders")),
                                "silver", "returns_matched")
        flags = {"order_items_validated": ~F.col("is_valid"),
                 "payments_validated": ~F.col("is_valid_settlement_sequence"),
                 "returns_matched": F.col("is_orphaned")}
        tables = ["order_items_validated", "order_items_priced", "orders_enriched", "payments_validated",
                  "returns_matched"]
        figures = figures_of([(t, wh.read("silver", t), {"flagged": F.count_if(flags[t])} if t in flags else {})
                              for t in tables])
        rows = [(t, figures[t]["rows"], figures[t].get("flagged", 0)) for t in tables]
        self.written.extend(("silver", t, n) for t, n, _ in rows)
        return self._report(rows, "table_name STRING, row_count BIGINT, flagged_rows BIGINT")

    # gold
    def gold(self) -> DataFrame:
        """Write both fact tables from stored silver tables and run the gold checks."""
        wh = self.warehouse
        priced = wh.read("silver", "order_items_priced")
        wh.overwrite_unmeasured(priced, "gold", "fct_order_items")
        fact = modeling.fct_orders(wh.read("silver", "orders_enriched"), priced, wh.read("silver", "payments_validated"),
                                   wh.read("silver", "returns_matched"))
        wh.overwrite_unmeasured(fact, "gold", "fct_orders")
        figures = figures_of([
            ("fct_order_items", wh.read("gold", "fct_order_items"), {}),
            ("fct_orders", wh.read("gold", "fct_orders"), {"negative": F.count_if(F.col("order_net_amount") < 0)}),
            ("order_items_priced", priced, {}),
            ("orders_enriched", wh.read("silver", "orders_enriched"), {}),
        ])
        items, orders = figures["fct_order_items"], figures["fct_orders"]
        rows = [("fct_order_items", items["rows"], 0, items["rows"] == figures["order_items_priced"]["rows"]),
                ("fct_orders", orders["rows"], orders["negative"], orders["rows"] == figures["orders_enriched"]["rows"])]
        self.written.extend(("gold", t, n) for t, n, _, _ in rows)
        return self._report(rows, "table_name STRING, row_count BIGINT, negative_net_orders BIGINT, "
                                  "matches_source BOOLEAN")

    # quality figures of the stored run
    def dq_figures(self) -> DataFrame:
        wh = self.warehouse
        raw = [(t, self.raw(t)) for t in RAW_TABLES]
        histories = {t: wh.scd2_history("silver", t).read() for t, _, _ in SILVER_HISTORIES}
        return dq_summary(
            validated=wh.read("silver", "order_items_validated"),
            payments=wh.read("silver", "payments_validated"),
            returns=wh.read("silver", "returns_matched"),
            enriched=wh.read("silver", "orders_enriched"),
            fact=wh.read("gold", "fct_orders"),
            customers_history=histories["customers_scd2"],
            products_history=histories["products_scd2"],
            raw_tables=raw,
        )

    def record_checks(self) -> DataFrame:
        """Append this run's quality figures, stamped with the run time, to the check history."""
        figures = self.dq_figures()
        wh = self.warehouse
        wh.append(figures.withColumn("run_at", F.lit(self.run_ts).cast("timestamp")), "audit", "dq_history")
        return wh.read("audit", "dq_history").where(F.col("run_at") == F.lit(self.run_ts).cast("timestamp")).drop("run_at")

    def run_all(self, on_stage: Callable[[str], None] | None = None) -> DataFrame:
        """Bronze, histories, silver and gold, shown to readers and SQL at once, then the checks; one row per written table."""
        self.written = []
        with self.warehouse.together():
            for stage in (self.bronze, self.silver_scd2, self.silver_transform, self.gold):
                stage()
                if on_stage:
                    on_stage(stage.__name__)
        self.publish()
        self.record_checks()
        return self._report(self.written, "layer STRING, table_name STRING, row_count BIGINT")

    def publish(self) -> None:
        """Let SQL read every table of this run by layer and name, such as ``gold.fct_orders``."""
        for layer, table, _ in self.written:
            self.warehouse.publish(layer, table)

    def catalog(self) -> DataFrame:
        """Every column of the published tables with its type and the table's rows, as SQL shows them."""
        tables = [(layer, table, self.spark.table(f"`{layer}`.`{table}`")) for layer, table, _ in self.written]
        counts = figures_of([(f"{layer}.{table}", df, {}) for layer, table, df in tables])
        rows = [(layer, table, f.name, f.dataType.simpleString(), counts[f"{layer}.{table}"]["rows"])
                for layer, table, df in tables for f in df.schema.fields]
        return self._report(rows, "layer STRING, table_name STRING, column_name STRING, data_type STRING, row_count BIGINT")


def dq_summary(validated: DataFrame, payments: DataFrame, returns: DataFrame, enriched: DataFrame, fact: DataFrame,
               customers_history: DataFrame, products_history: DataFrame,
               raw_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """All quality figures of one run as ``(check_name, value)`` rows."""
    def pairs(df: DataFrame, names: list[str]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("value")) for n in names])
        return df.select(F.inline(arr))

    def missing_open(history: DataFrame, spec: hist.HistorySpec, name: str) -> DataFrame:
        bad = hist.keys_without_one_open_row(history, spec)
        return bad.agg(F.count(F.lit(1)).alias(name))

    repeated = checks.raw_duplicate_rows(raw_tables).agg(F.sum("repeated_rows").alias("repeated_raw_rows"))
    parts = [
        pairs(checks.invalid_line_count(validated), ["invalid_lines", "total_lines"]),
        pairs(checks.bad_settlement_count(payments), ["early_settlements"]),
        pairs(checks.orphan_return_count(returns), ["orphaned_returns", "total_returns"]),
        pairs(checks.negative_total_count(fact), ["negative_net_rows"]),
        pairs(checks.row_count_reconciliation(enriched, fact), ["source_rows", "fact_rows"]),
        pairs(missing_open(customers_history, hist.CUSTOMER_HISTORY, "customer_keys_without_one_open_row"),
              ["customer_keys_without_one_open_row"]),
        pairs(missing_open(products_history, hist.PRODUCT_HISTORY, "product_keys_without_one_open_row"),
              ["product_keys_without_one_open_row"]),
        pairs(repeated, ["repeated_raw_rows"]),
    ]
    return checks.union_all(parts)
