"""Physical plans: no Python evaluation, no cartesian products, pushdown and pruning at the scan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from millrace.plans import analytics, defects, quality
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def model(spark):
    return RetailModel(RawTables.load(spark, data_dir("sf0.001")))


def lazy_frames(spark, model):
    src = data_dir("sf0.001")
    return {
        "fct_orders": model.fct_orders,
        "order_items_validated": model.order_items_validated,
        "orders_enriched": model.orders_enriched,
        "customers_history": model.customers_history,
        "daily_revenue_by_store": analytics.daily_revenue_by_store(spark, src),
        "monthly_category_revenue": analytics.monthly_category_revenue(spark, src),
        "region_channel_cube": analytics.region_channel_cube(spark, src),
        "customer_running_spend": analytics.customer_running_spend(spark, src),
        "days_between_orders": analytics.days_between_orders(spark, src),
        "top_customers_per_region": analytics.top_customers_per_region(spark, src),
        "point_in_time_loyalty_tier": analytics.point_in_time_loyalty_tier(spark, src),
        "basket_pair_counts": analytics.basket_pair_counts(spark, src),
        "null_rate_report": quality.null_rate_report(spark, src),
        "raw_duplicate_rows": quality.raw_duplicate_rows(spark, src),
        "referential_integrity_report": quality.referential_integrity_report(spark, src),
        "inject_sign_flips": defects.inject_sign_flips(spark, src),
    }


def test_no_python_evaluation_or_cartesian_product(spark, model):
    for name, df in lazy_frames(spark, model).items():
        text = plan_text(df)
        for node in PYTHON_NODES + CROSS_NODES:
            assert node not in text, f"{name} plans {node}"


def test_filters_reach_the_scan(spark, model):
    text = plan_text(model.raw.payments.where(F.col("amount") < 0).select("payment_id"))
    assert "PushedFilters: [IsNotNull(amount), LessThan(amount,0.0)]" in text
    assert "ReadSchema: struct<payment_id:bigint,amount:double>" in text


def test_fact_reads_only_needed_columns(spark, model):
    text = plan_text(model.fct_orders)
    # The product dimension contributes its key alone to the orphan check.
    assert "ReadSchema: struct<product_id:bigint,product_name:string,category:string,unit_price:double,updated_at:string,extract_id:int>" in text
    assert "order_lines.parquet" in text
    lines_scan = [block for block in text.split("\n\n") if "order_lines.parquet" in block]
    assert all("landed_at" in b or "ReadSchema" not in b for b in lines_scan)


def test_bronze_ingest_is_map_only(spark, model):
    text = plan_text(model.bronze("customers"))
    assert "Exchange" not in text


def test_shuffled_data_is_read_in_small_parts(spark):
    # Wider tasks join and sort so many rows that their memory grows with the input.
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
