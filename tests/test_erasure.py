"""Erased customers leave no trace in any stored file, and runs started again and refreshed keep it so."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_same_rows, spark_rows
from millrace.operators import history as hist
from millrace.plans import layers
from millrace.plans.erasure import PERSONAL, erase_customers
from millrace.plans.retail import RetailModel
from millrace.plans.runs import MedallionRun
from millrace.sources.raw import RawTables
from millrace.sources.warehouse import Warehouse

SOURCE = "sf0.001"


@pytest.fixture(scope="module")
def model(spark):
    return RetailModel(RawTables.load(spark, data_dir(SOURCE)))


def traces(root, ids):
    """Stored values of the erased customers' names and emails, from every file below ``root``."""
    found = []
    for path in Path(root).rglob("*.parquet"):
        names = pq.ParquetFile(path).schema_arrow.names
        personal = [c for c in (*PERSONAL, "customer_name") if c in names]
        if personal and "customer_id" in names:
            rows = pq.ParquetFile(path).read(columns=["customer_id", *personal]).to_pylist()
            found += [r for r in rows if r["customer_id"] in ids and any(r[c] for c in personal)]
    return found


def test_no_stored_file_keeps_personal_data(spark, tmp_path, model):
    root = str(tmp_path / "wh")
    MedallionRun(spark, data_dir(SOURCE), Warehouse(spark, root)).run_all()
    before = Warehouse(spark, root)
    history = spark_rows(before.read("silver", "customers_scd2").select(*hist.CUSTOMER_HISTORY.columns))
    fact = before.read("gold", "fct_orders")
    ids = {r[0] for r in fact.where("customer_name != ''").select("customer_id").distinct().orderBy("customer_id").limit(5).collect()}
    net = fact.agg(F.sum("order_net_amount"), F.count(F.lit(1))).first()
    assert traces(root, ids)

    erase_customers(before, spark.createDataFrame([(i,) for i in ids], "customer_id bigint"))
    assert traces(root, ids) == []
    after = spark_rows(Warehouse(spark, root).read("silver", "customers_scd2").select(*hist.CUSTOMER_HISTORY.columns))
    kept = [i for i, c in enumerate(hist.CUSTOMER_HISTORY.columns) if c not in (*PERSONAL, "scd_hash")]
    assert_same_rows([tuple(r[i] for i in kept) for r in after], [tuple(r[i] for i in kept) for r in history])
    assert_same_rows([r for r in after if r[0] not in ids], [r for r in history if r[0] not in ids])
    again = Warehouse(spark, root).read("gold", "fct_orders").agg(F.sum("order_net_amount"), F.count(F.lit(1))).first()
    assert again[1] == net[1] and again[0] == pytest.approx(net[0])

    # Another run lands the same extracts again, and a history started anew takes them without the names.
    wh = Warehouse(spark, root)
    erase_customers(wh, spark.createDataFrame([(i,) for i in ids], "customer_id bigint"))
    MedallionRun(spark, data_dir(SOURCE), wh).run_all()
    assert traces(root, ids) == []
    assert_same_rows(spark_rows(wh.read("silver", "customers_scd2").select(*hist.CUSTOMER_HISTORY.columns)), after)


def test_customers_missing_in_the_latest_extract_are_erased(spark, model):
    erased = layers.customer_erasure(spark, data_dir(SOURCE))
    want = spark_rows(model.customers_history)
    latest = {r[0] for r in model.raw.customer_extracts.where("extract_id = 4").select("customer_id").collect()}
    rows = spark_rows(erased)
    assert len(rows) == len(want) and all(r[-1] == (r[0] not in latest) for r in rows) and any(r[-1] for r in rows)
    assert_same_rows([r[:-1] for r in rows if not r[-1]], [r for r in want if r[0] in latest])
    assert all(r[1:4] == (None, None, None) for r in rows if r[-1])


def test_readers_see_the_old_run_until_the_refresh_has_finished(spark, model):
    rows = layers.atomic_medallion_refresh(spark, data_dir(SOURCE)).collect()
    assert len(rows) == 16 and all(r["first_rows"] == r["stopped_rows"] for r in rows)
    found = {r["table_name"]: r for r in rows if r["layer"] != "bronze"}
    assert found["fct_orders"]["final_rows"] == model.fct_orders.count() > found["fct_orders"]["first_rows"]
    assert found["customers_scd2"]["final_rows"] == model.customers_history.count()
    assert found["customers_scd2"]["first_rows"] == hist.history_from_snapshots(
        model.bronze("customers").where("extract_id < 4"), hist.CUSTOMER_HISTORY).count()


def test_withdrawn_extract_leaves_no_version(spark, model):
    want = hist.history_from_snapshots(model.bronze("customers").where("extract_id != 3"), hist.CUSTOMER_HISTORY)
    got = layers.customer_extract_withdrawal(spark, data_dir(SOURCE)).select(want.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))
