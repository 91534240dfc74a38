"""Tables stamped with the run's load time: every other column against DuckDB, one load time per run."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_same_rows, duck_connection, duck_rows, spark_rows
from millrace.plans import layers
from millrace.plans.reference_sql import with_shared_tables

PARSE = """CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')
     WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
     WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y') END"""


def parsed(c):
    return PARSE.format(c=c)


EXPECTED = {
    "bronze_customers": f"""SELECT customer_id, first_name, last_name, email, signup_date AS signup_date_raw, loyalty_tier,
        updated_at AS updated_at_raw, extract_id, extracted_at, {parsed('signup_date')}, {parsed('updated_at')},
        email IS NULL, loyalty_tier IS NULL FROM customer_extracts""",
    "bronze_products": f"""SELECT product_id, product_name, category, unit_price, updated_at AS updated_at_raw, extract_id,
        extracted_at, {parsed('updated_at')} FROM product_extracts""",
    "bronze_stores": "SELECT * FROM stores",
    "bronze_orders": f"""SELECT order_id, customer_id, store_id, order_date AS order_date_raw, status, channel, landed_at,
        {parsed('order_date')} FROM shop_orders""",
    "bronze_order_items": "SELECT * FROM order_lines",
    "bronze_payments": f"""SELECT payment_id, order_id, payment_date AS payment_date_raw, settle_date AS settle_date_raw, amount,
        payment_method, landed_at, {parsed('payment_date')}, {parsed('settle_date')} FROM payments""",
    "bronze_returns": f"""SELECT return_id, order_id, return_date AS return_date_raw, refund_amount, reason, landed_at,
        {parsed('return_date')} FROM order_returns""",
    "order_items_validated": with_shared_tables("SELECT * FROM order_items_validated"),
    "order_items_priced": with_shared_tables("SELECT * FROM order_items_priced"),
    "fct_order_items": with_shared_tables("SELECT * FROM order_items_priced"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_except_load_time(spark, name, scale):
    source = data_dir(scale)
    df = getattr(layers, name)(spark, source)
    assert df.columns[-1] == "_ingested_at" or "_ingested_at" in df.columns
    assert df.select("_ingested_at").distinct().count() == 1
    got = spark_rows(df.drop("_ingested_at"))
    _, want = duck_rows(duck_connection(source), EXPECTED[name])
    assert_same_rows(got, want, name)


def test_bronze_runs_share_one_load_time(spark):
    from millrace.plans.layers import new_warehouse
    from millrace.plans.runs import MedallionRun

    wh = new_warehouse(spark)
    MedallionRun(spark, data_dir("sf0.001"), wh).bronze()
    stamps = set()
    for t in ("customers", "products", "stores", "orders", "order_items", "payments", "returns"):
        stamps |= {r[0] for r in wh.read("bronze", t).select("_ingested_at").distinct().collect()}
    assert len(stamps) == 1
    assert wh.read("bronze", "orders").where(F.col("order_date").isNull() & F.col("order_date_raw").isNotNull()).count() > 0


def test_fact_from_csv_exports_equals_fact_from_parquet(spark, tmp_path):
    from millrace.plans.retail import RetailModel
    from millrace.sources.delimited import write_csv
    from millrace.sources.raw import RAW_TABLES, RawTables

    source = data_dir("sf0.001")
    raw = RawTables.load(spark, source)
    for t in RAW_TABLES:
        write_csv(raw.get(t), str(tmp_path / t))
    from_csv = RetailModel(RawTables.load_csv(spark, str(tmp_path))).fct_orders
    from_parquet = RetailModel(raw).fct_orders
    assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet), "fact via csv")
