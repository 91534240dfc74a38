"""The building-block jobs agree with the table-level jobs they are part of."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import assert_same_rows, spark_rows
from millrace.plans import layers, quality, steps
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RawTables


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def model(spark, src):
    return RetailModel(RawTables.load(spark, src))


def test_opened_and_closed_versions_match_the_change_counts(spark, src):
    counts = quality.scd2_version_counts(spark, src).where(F.col("entity") == "customers")
    last = counts.orderBy(F.col("extract_id").desc()).first()
    assert steps.scd2_close_versions(spark, src).count() == last["changed_keys"]
    assert steps.scd2_open_versions(spark, src).count() == last["new_keys"] + last["changed_keys"]
    detected = {r["change_type"]: r["count"] for r in steps.scd2_detect_changes(spark, src).groupBy("change_type").count().collect()}
    assert detected == {k: last[f"{k}_keys"] for k in ("new", "changed", "unchanged", "absent") if last[f"{k}_keys"]}


def test_initial_load_opens_every_key_of_the_first_extract(spark, src, model):
    first = steps.scd2_initial_load(spark, src)
    keys = model.raw.customer_extracts.where(F.col("extract_id") == 1).select("customer_id").distinct().count()
    assert first.count() == keys and first.where(~F.col("is_current")).count() == 0


def test_filters_and_rollups_agree_with_the_fact(spark, src, model):
    kept = steps.flag_filter(spark, src)
    assert kept.where(F.col("table_name") == "order_items").count() == model.order_items_priced.count()
    fact = model.fct_orders.select("order_id", "valid_item_count", "order_gross_amount", "order_net_amount",
                                   "return_count", "total_refund_amount")
    assert_same_rows(spark_rows(steps.zero_fill(spark, src)), spark_rows(fact), "zero_fill")
    rollup = steps.join_item_rollup(spark, src).fillna(0, ["valid_item_count"])
    assert rollup.agg(F.sum("valid_item_count")).first()[0] == model.order_items_priced.join(
        model.orders_enriched.select("order_id"), "order_id", "left_semi").count()


def test_sinks_replace_append_and_scan_back(spark, src, model):
    for r in steps.table_overwrite(spark, src).collect():
        assert r["rows_written"] == r["rows_stored"]
    assert steps.table_append(spark, src).count() == 22
    log = steps.table_create_if_absent(spark, src).collect()
    assert [r["version"] for r in log] == [1, 2, 3, 4]
    assert_same_rows(spark_rows(steps.csv_scan(spark, src)), spark_rows(model.raw.order_lines), "csv_scan")
    assert steps.table_scan(spark, src).count() == model.raw.shop_orders.count()


def test_parsed_dates_cover_every_raw_date_value(spark, src):
    parsed = steps.parse_mixed_timestamps(spark, src)
    bad = parsed.where(F.col("raw_value").isNotNull() & F.col("parsed").isNull()).select(
        "table_name", "column_name", "row_id", "raw_value").distinct()
    assert_same_rows(spark_rows(bad), spark_rows(quality.unparseable_dates(spark, src)), "unparseable")
    assert layers.bronze_ingest_run is steps.bronze_ingest
