"""Merging small files, and histories whose source adds a column."""

import datetime as dt

from millrace.operators.history import PRODUCT_HISTORY
from millrace.operators.ingest import SPEC_BY_NAME, bronze_table
from millrace.plans.history import HistoryJob, apply_deliveries
from millrace.plans.layers import new_warehouse
from millrace.sources.raw import raw_schema
from millrace.sources.warehouse import Warehouse, path_exists, stored_files


def extract(spark, extract_id, *products):
    """A product extract with (id, name) rows made up for the test."""
    at = dt.datetime(2025, extract_id, 1)
    rows = [{"product_id": i, "product_name": name, "category": "c", "unit_price": 1.0, "updated_at": f"2025-0{extract_id}-01",
             "extract_id": extract_id, "extracted_at": at} for i, name in products]
    schema = raw_schema("product_extracts")
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)


def versions(history):
    return sorted((r.product_id, r.extract_id, r.product_name, r.is_current) for r in history.collect())


def test_readers_finish_before_replaced_files_go(spark):
    warehouse = new_warehouse(spark)
    rows = spark.range(100).repartition(20)
    warehouse.overwrite(rows, "gold", "t")
    old = warehouse.data_paths("gold", "t")
    with warehouse.reading() as reader:
        found = reader.read("gold", "t")
        warehouse.compact("gold", "t")
        assert warehouse.remove_replaced() == 0
        assert found.count() == 100
    # Another object removes nothing that it did not write.
    assert Warehouse(spark, warehouse.root).remove_replaced() == 0
    assert warehouse.remove_replaced() == 1
    assert path_exists(spark, old[0]) is False
    assert stored_files(spark, warehouse.data_paths("gold", "t"))[0] == 1
    assert sorted(r.id for r in warehouse.read("gold", "t").collect()) == list(range(100))
    warehouse.append(spark.range(100, 101), "gold", "t")
    assert warehouse.read("gold", "t").count() == 101


def test_compacted_history_takes_later_extracts_and_withdrawals(spark):
    warehouse = new_warehouse(spark)
    raw = [extract(spark, 1, (1, "a"), (2, "b")), extract(spark, 2, (1, "A"), (2, "b")), extract(spark, 3, (1, "AA"), (3, "c"))]
    bronze = [bronze_table(r, SPEC_BY_NAME["products"], None) for r in raw]
    history = HistoryJob(warehouse.scd2_history("silver", "products_scd2"), PRODUCT_HISTORY)
    history.run(bronze[0].union(bronze[1]))
    before = versions(history.current())
    for _ in range(2):
        warehouse.compact("silver", "products_scd2")
        assert warehouse.remove_replaced() > 0
        assert versions(warehouse.read("silver", "products_scd2")) == before
    everything = bronze[0].union(bronze[1]).union(bronze[2])
    history = HistoryJob(warehouse.scd2_history("silver", "products_scd2"), PRODUCT_HISTORY)
    history.run(everything)
    assert versions(history.current()) == [(1, 1, "a", False), (1, 2, "A", False), (1, 3, "AA", True), (2, 1, "b", True), (3, 3, "c", True)]
    history.withdraw(everything, 2)
    assert versions(history.current()) == [(1, 1, "a", False), (1, 3, "AA", True), (2, 1, "b", True), (3, 3, "c", True)]


def test_history_takes_up_a_new_column_and_keeps_it(spark):
    warehouse = new_warehouse(spark)

    def deliver(*extracts):
        job = HistoryJob(warehouse.scd2_history("silver", "products_scd2"), PRODUCT_HISTORY)
        apply_deliveries(job, extracts, SPEC_BY_NAME["products"])

    second = extract(spark, 2, (1, "a"), (2, "B")).selectExpr("concat('S', product_id) AS supplier", "*")
    deliver(extract(spark, 1, (1, "a"), (2, "b")), second.select(*sorted(second.columns)))
    # A later extract lacks the column again.
    deliver(extract(spark, 3, (1, "aa"), (2, "B")))
    want = [(1, 1, None), (1, 3, None), (2, 1, None), (2, 2, "S2")]
    warehouse.show_history("silver", "products_scd2")
    warehouse.publish("silver", "products_scd2")
    for history in (warehouse.read("silver", "products_scd2"), spark.table("silver.products_scd2")):
        assert sorted((r.product_id, r.extract_id, r.supplier) for r in history.collect()) == want
