"""Streaming jobs over files that land in several parts, stopped and restarted mid-way.

Each table of the smallest scale is cut, in ``landed_at`` order, into parts that land one after
another; each job first sees the first parts only, is started again after the rest arrive, and a
third start without new files must change nothing. The final tables must equal the batch results.
"""

import datetime as dt
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_same_rows, spark_rows
from millrace.operators import history as hist
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RawTables
from millrace.sources.warehouse import BucketedTable, HistoryTable, VersionedTable
from millrace.streaming import jobs, runs
from millrace.streaming.sources import landed

PARTS = 4


def land(source: str, folder: Path, table: str, upto: int, order: str = "landed_at"):
    """Write parts ``[0, upto)`` of ``table`` into ``folder``, oldest first, with increasing times."""
    data = pq.read_table(f"{source}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [(order, "ascending")]))
    size = -(-data.num_rows // PARTS)
    folder.mkdir(parents=True, exist_ok=True)
    base = time.time() - 1000
    for i in range(upto):
        path = folder / f"{table}-{i:03d}.parquet"
        if not path.exists():
            pq.write_table(data.slice(i * size, size), path)
            os.utime(path, (base + i, base + i))


def land_out_of_order(source: str, folder: Path, table: str):
    """An empty file first, then the newer half of the rows, then the older half with some repeats."""
    data = pq.read_table(f"{source}/{table}.parquet")
    arrival = "landed_at" if "landed_at" in data.column_names else "extracted_at"
    data = data.take(pc.sort_indices(data, [(arrival, "ascending")]))
    half = data.num_rows // 2
    folder.mkdir(parents=True)
    for i, part in enumerate([data.slice(0, 0), data.slice(half), data.slice(0, half + 20)]):
        pq.write_table(part, folder / f"{table}-{i}.parquet")
        os.utime(folder / f"{table}-{i}.parquet", (time.time() - 1000 + i,) * 2)


def run_in_phases(source, folder, tables, run, order="landed_at"):
    if order == "any":
        land_out_of_order(source, folder, tables[0])
        return run()
    for upto in (PARTS // 2, PARTS, PARTS):
        for t in tables:
            land(source, folder, t, upto, order)
        run()


def stream(spark, folder, table):
    return landed(spark, str(folder), table, max_files_per_trigger=1)


@pytest.fixture()
def model(spark):
    return RetailModel(RawTables.load(spark, data_dir("sf0.001")))


def test_bronze_order_items_exactly_once(spark, tmp_path, model):
    land_dir, out = tmp_path / "land", str(tmp_path / "out")
    run_in_phases(data_dir("sf0.001"), land_dir, ["order_lines"],
                  lambda: jobs.ingest_order_items(stream(spark, land_dir, "order_lines"), out, str(tmp_path / "ck")))
    got = spark_rows(spark.read.parquet(out).drop("_ingested_at"))
    assert_same_rows(got, spark_rows(model.raw.order_lines), "order items")


@pytest.mark.parametrize("order", ["landed_at", "any"])
def test_order_dedup(spark, tmp_path, model, order):
    land_dir, out = tmp_path / "land", str(tmp_path / "out")
    run_in_phases(data_dir("sf0.001"), land_dir, ["shop_orders"],
                  lambda: jobs.dedup_orders(stream(spark, land_dir, "shop_orders"), out, str(tmp_path / "ck")), order)
    assert_same_rows(spark_rows(jobs.read_batches(spark, out)), spark_rows(model.raw.shop_orders.distinct()), "dedup")


@pytest.mark.parametrize("order", ["landed_at", "any"])
def test_daily_order_counts_match_batch(spark, tmp_path, model, order):
    land_dir = tmp_path / "land"
    table = VersionedTable(spark, str(tmp_path / "state"))
    run_in_phases(data_dir("sf0.001"), land_dir, ["shop_orders"],
                  lambda: jobs.daily_order_counts(stream(spark, land_dir, "shop_orders"), table, str(tmp_path / "ck")), order)
    b = model.bronze("orders").drop("_ingested_at").distinct()
    accepted = b.where(F.col("order_date").isNotNull()
                       & ~(F.col("landed_at") > F.col("order_date") + F.expr("INTERVAL 48 HOURS")))
    want = accepted.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count_distinct("order_id").cast("bigint"), F.count(F.lit(1)).cast("bigint"))
    assert_same_rows(spark_rows(table.read(part="counts")), spark_rows(want), "daily counts")


def test_days_are_emitted_when_closed_at_the_end_and_when_corrected(spark, tmp_path):
    # Made-up orders: (order_id, order_date, landed_at) per landed file.
    files = [[(1, "2025-03-01", "2025-03-01 10:00:00"), (2, "2025-03-02", "2025-03-02 10:00:00")],
             [(3, "2025-03-05", "2025-03-05 10:00:00")],
             [(4, "2025-03-01", "2025-03-01 11:00:00"), (5, "2025-03-01", "2025-03-09 11:00:00"), (3, "2025-03-05", "2025-03-05 10:00:00")]]
    table = VersionedTable(spark, str(tmp_path / "state"))
    (tmp_path / "land").mkdir()
    schema = pq.read_schema(f"{data_dir('sf0.001')}/shop_orders.parquet")
    found = []
    for number, rows in enumerate(files):
        data = [dict(order_id=i, customer_id=1, store_id=1, order_date=day, status="completed", channel="online",
                     landed_at=dt.datetime.fromisoformat(at + "+00:00")) for i, day, at in rows]
        pq.write_table(pa.Table.from_pylist(data, schema), tmp_path / f"land/shop_orders-{number}.parquet")
        before = table.current_version() or 0
        jobs.daily_order_counts(stream(spark, tmp_path / "land", "shop_orders"), table, str(tmp_path / "ck"))
        fresh = table.read_segments("emitted").where(f"version > {before}").collect()
        found.append(sorted((r["order_day"].day, r["orders"], r["reason"]) for r in fresh))
    # The first file closes nothing; the second closes no day not emitted before; the third corrects the first day.
    assert found == [[(1, 1, "open"), (2, 1, "open")], [(5, 1, "open")], [(1, 2, "corrected")]]
    assert {(r["order_day"].day, r["orders"]) for r in jobs.emitted_days(table).collect()} == {(1, 2), (2, 1), (5, 1)}


def test_days_close_while_the_stream_goes_on(spark, tmp_path, model):
    table = VersionedTable(spark, str(tmp_path / "state"))
    land(data_dir("sf0.001"), tmp_path / "land", "shop_orders", PARTS)
    one_at_a_time = landed(spark, str(tmp_path / "land"), "shop_orders", max_files_per_trigger=1)
    jobs.daily_order_counts(one_at_a_time, table, str(tmp_path / "ck"))
    reasons = table.read_segments("emitted").groupBy("reason").count().collect()
    counts = {r["reason"]: r["count"] for r in reasons}
    # The last rows land long after the last order, so hardly any day is left open.
    assert counts["closed"] > 200 and counts.get("open", 0) <= 5
    assert_same_rows(spark_rows(jobs.emitted_days(table)), spark_rows(table.read(part="counts")), "emitted days")


@pytest.mark.parametrize("order", ["landed_at", "any"])
def test_invalid_line_counts_match_batch(spark, tmp_path, model, order):
    land_dir = tmp_path / "land"
    table = VersionedTable(spark, str(tmp_path / "state"))
    current = hist.current_rows(model.products_history)
    run_in_phases(data_dir("sf0.001"), land_dir, ["order_lines"],
                  lambda: jobs.invalid_line_counts(stream(spark, land_dir, "order_lines"), current, table,
                                                   str(tmp_path / "ck")), order)
    v = model.order_items_validated
    want = v.groupBy(F.to_date("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).cast("bigint"), F.count_if(~F.col("is_valid")).cast("bigint"),
        F.count_if(F.col("is_valid").isNull()).cast("bigint"))
    assert_same_rows(spark_rows(table.read(part="counts")), spark_rows(want), "invalid lines")


def test_fct_orders_upsert_matches_batch_fact(spark, tmp_path, model):
    land_dir = tmp_path / "land"
    table = BucketedTable(spark, str(tmp_path / "fct"), "order_id")

    def run():
        streams = {t: stream(spark, land_dir, t) for t in jobs.FACT_SOURCES}
        jobs.upsert_fct_orders(streams, model.customers_history, model.products_history, model.raw.stores, table,
                               str(tmp_path / "landed"), str(tmp_path / "ck"))

    run_in_phases(data_dir("sf0.001"), land_dir, list(jobs.FACT_SOURCES), run)
    assert_same_rows(spark_rows(table.read()), spark_rows(model.fct_orders), "fct upsert")


@pytest.mark.parametrize("order", ["extract_id", "any"])
def test_customer_history_stream_matches_batch_history(spark, tmp_path, model, order):
    land_dir = tmp_path / "land"
    table = HistoryTable(spark, str(tmp_path / "hist"))
    run_in_phases(data_dir("sf0.001"), land_dir, ["customer_extracts"],
                  lambda: jobs.customers_history_stream(stream(spark, land_dir, "customer_extracts"), table,
                                                        str(tmp_path / "landed"), str(tmp_path / "ck")),
                  order)
    want = hist.history_from_snapshots(model.bronze("customers"), hist.CUSTOMER_HISTORY)
    assert_same_rows(spark_rows(table.read()), spark_rows(want), "history stream")


def test_customer_history_stream_restarts_between_extracts(spark, tmp_path, model):
    # All extracts in one file and so in one micro-batch, stopped after the second of its commits.
    (tmp_path / "land").mkdir()
    pq.write_table(pq.read_table(f"{data_dir('sf0.001')}/customer_extracts.parquet"), tmp_path / "land/customer_extracts-0.parquet")

    class Stopping(HistoryTable):
        def commit(self, version, applied, rows, state):
            if version == 3:
                raise RuntimeError("stopped")
            super().commit(version, applied, rows, state)

    def run(table):
        jobs.customers_history_stream(stream(spark, tmp_path / "land", "customer_extracts"), table,
                                      str(tmp_path / "landed"), str(tmp_path / "ck"))

    with pytest.raises(Exception, match="stopped"):
        run(Stopping(spark, str(tmp_path / "hist")))
    table = HistoryTable(spark, str(tmp_path / "hist"))
    run(table)
    want = hist.history_from_snapshots(model.bronze("customers"), hist.CUSTOMER_HISTORY)
    assert_same_rows(spark_rows(table.read()), spark_rows(want), "history after a stop")


def test_late_payment_split_routes_every_row_once(spark, tmp_path, model):
    land_dir = tmp_path / "land"
    bronze, quarantine = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    run_in_phases(data_dir("sf0.001"), land_dir, ["payments"],
                  lambda: jobs.split_late_payments(stream(spark, land_dir, "payments"), bronze, quarantine,
                                                   str(tmp_path / "ck")))
    b, q = jobs.read_batches(spark, bronze), jobs.read_batches(spark, quarantine)
    assert b.count() + q.count() == model.raw.payments.count()
    late = F.col("landed_at") > F.col("payment_date") + F.expr("INTERVAL 48 HOURS")
    assert q.where(~late).count() == 0 and b.where(late).count() == 0


def days(column):
    return F.to_date(column).alias("day")


@pytest.mark.parametrize("query, rows", [
    ("stream_bronze_order_items", lambda m: m.raw.order_lines),
    ("stream_customers_scd2", lambda m: m.customers_history),
    ("stream_fct_orders_upsert", lambda m: m.fct_orders),
    ("stream_daily_order_counts", lambda m: m.bronze("orders").select(days("order_date"), "landed_at", "order_date").where(
        "landed_at <= order_date + INTERVAL 48 HOURS").select("day").distinct()),
    ("stream_invalid_line_counts", lambda m: m.raw.order_lines.select(days("landed_at")).distinct()),
    ("stream_late_payment_split", lambda m: m.raw.payments),
    ("stream_order_dedup", lambda m: m.raw.shop_orders.distinct()),
])
def test_tables_stored_as_folders_of_part_files(spark, tmp_path, model, query, rows):
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        data = pq.read_table(path)
        half = data.num_rows // 2
        (tmp_path / path.name).mkdir()
        for i, part in enumerate([data.slice(0, half), data.slice(half)]):
            pq.write_table(part, tmp_path / path.name / f"part-{i}.parquet")
    assert getattr(runs, query)(spark, str(tmp_path)).count() == rows(model).count() > 0


def test_first_seen_rows_of_a_day_are_in_one_file(spark, tmp_path):
    rows = spark.range(2000).selectExpr("date_add(date'2025-01-01', cast(id % 20 AS int)) AS day", "cast(id AS string) AS row_key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert jobs.store_first_seen(rows, "day", str(tmp_path), 0).count() == 2000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list(tmp_path.rglob("*.parquet"))) == 20
