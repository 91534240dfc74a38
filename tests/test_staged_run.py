"""The staged run from CSV files, and its tables under their SQL names."""

import pytest

from conftest import data_dir
from frames import assert_same_rows, spark_rows
from millrace.plans.retail import RetailModel
from millrace.plans.runs import MedallionRun, SchemaMismatch
from millrace.session import scratch_folder
from millrace.sources.delimited import write_csv
from millrace.sources.raw import RAW_TABLES, RawTables
from millrace.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables.load(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def run(spark, raw):
    folder = scratch_folder(spark, "csv-source")
    for table in RAW_TABLES:
        write_csv(raw.get(table), f"{folder}/{table}")
    run = MedallionRun(spark, folder, Warehouse(spark, scratch_folder(spark, "warehouse")), source_format="csv")
    run.run_all()
    return run


@pytest.mark.parametrize("name, expected", [
    ("gold.fct_orders", "fct_orders"), ("silver.customers_scd2", "customers_history"),
    ("silver.products_scd2", "products_history"), ("silver.payments_validated", "payments_validated")])
def test_tables_of_a_csv_run_answer_sql(spark, raw, run, name, expected):
    want = getattr(RetailModel(raw), expected)
    got = spark.sql(f"SELECT * FROM {name}")
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(spark_rows(got.select(want.columns)), spark_rows(want), name)


def test_catalog_lists_every_column_and_row_count(spark, run):
    listed = run.catalog().collect()
    assert len({(r.layer, r.table_name) for r in listed}) == 16
    for r in listed:
        if r.layer == "gold":
            assert r.row_count == run.warehouse.read(r.layer, r.table_name).count()


def test_names_show_what_a_later_run_wrote(spark, run):
    stores = run.warehouse.read("bronze", "stores").limit(3).collect()
    schema = run.warehouse.read("bronze", "stores").schema
    run.warehouse.overwrite(spark.createDataFrame(stores, schema), "bronze", "stores")
    assert spark.table("bronze.stores").count() == 3


def test_wrong_csv_header_stops_the_run(spark, raw):
    folder = scratch_folder(spark, "csv-source")
    for table in RAW_TABLES:
        df = raw.get(table).limit(2)
        write_csv(df.withColumnRenamed("region", "area") if table == "stores" else df, f"{folder}/{table}")
    with pytest.raises(SchemaMismatch, match="area"):
        MedallionRun(spark, folder, Warehouse(spark, scratch_folder(spark, "warehouse")), source_format="csv").run_all()
