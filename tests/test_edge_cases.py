"""Hand-made rows for the edge cases of parsing, validation, pricing and the order fact."""

import datetime as dt

from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp
from millrace.operators import modeling, validate
from millrace.operators.ingest import SPEC_BY_NAME, bronze_table

RUN_TS = dt.datetime(2026, 1, 2, 3, 4, 5)


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(parse_mixed_timestamp("s")).collect()]


def test_time_of_day_is_kept(spark):
    assert parse(spark, ["2026-09-01 13:14:15"]) == [dt.datetime(2026, 9, 1, 13, 14, 15)]


def test_slash_dates_are_day_first(spark):
    assert parse(spark, ["01/09/2026"]) == [dt.datetime(2026, 9, 1)]


def test_malformed_dates_are_null(spark):
    bad = ["1/9/2026", "31/02/2026", "2026-09-01T13:14:15", "", " 2026-09-01", "2026-9-1", "09.01.2026", "N/A",
           "2026-09-01 24:00:00", "20260-09-01", None]
    assert parse(spark, bad) == [None] * len(bad)


def test_leap_day(spark):
    assert parse(spark, ["29/02/2024", "29/02/2025"]) == [dt.datetime(2024, 2, 29), None]


def test_bronze_keeps_raw_text_and_every_row(spark):
    raw = spark.createDataFrame(
        [(1, "2026-01-01", "2026-01-02", 5.0, "card", dt.datetime(2026, 1, 3)),
         (1, "2026-01-01", "2026-01-02", 5.0, "card", dt.datetime(2026, 1, 3)),
         (2, "bad", None, -1.0, None, dt.datetime(2026, 1, 3))],
        "payment_id bigint, payment_date string, settle_date string, amount double, payment_method string, "
        "landed_at timestamp").withColumn("order_id", F.lit(7).cast("bigint"))
    raw = raw.select("payment_id", "order_id", "payment_date", "settle_date", "amount", "payment_method", "landed_at")
    out = bronze_table(raw, SPEC_BY_NAME["payments"], RUN_TS)
    assert out.columns == ["payment_id", "order_id", "payment_date_raw", "settle_date_raw", "amount", "payment_method",
                           "landed_at", "payment_date", "settle_date", "_ingested_at"]
    rows = out.collect()
    assert len(rows) == 3
    assert {r["_ingested_at"] for r in rows} == {RUN_TS}
    assert rows[2]["payment_date_raw"] == "bad" and rows[2]["payment_date"] is None


def test_null_flags_mark_null_not_empty(spark):
    raw = spark.createDataFrame([(1, "", None), (2, None, " ")], "customer_id bigint, email string, loyalty_tier string")
    for c in ("first_name", "last_name", "signup_date", "updated_at"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    flags = raw.select("customer_id", F.col("email").isNull().alias("e"), F.col("loyalty_tier").isNull().alias("t"))
    assert sorted(tuple(r) for r in flags.collect()) == [(1, False, True), (2, True, False)]


def lines(spark, rows):
    return spark.createDataFrame(rows, "product_id bigint, order_item_id bigint, order_id bigint, quantity int, "
                                       "unit_price double, discount double, landed_at timestamp, _ingested_at timestamp")


def products(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id bigint")


def test_validation_flags_in_three_valued_logic(spark):
    ts = dt.datetime(2026, 1, 1)
    items = lines(spark, [
        (1, 1, 10, 0, 1.0, 0.0, ts, ts),       # zero quantity counts as negative
        (1, 2, 10, None, 1.0, 0.0, ts, ts),    # NULL quantity, nothing else: validity unknown
        (1, 3, 10, None, -1.0, 0.0, ts, ts),   # NULL quantity but a negative price: invalid
        (None, 4, 10, 1, 1.0, 0.0, ts, ts),    # NULL product is orphaned
        (9, 5, 10, 1, 1.0, 0.0, ts, ts),       # unknown product
        (1, 6, 10, 2, 10.0, 0.25, ts, ts),     # valid
        (1, 6, 10, 2, 10.0, 0.25, ts, ts),     # exact repeat, kept once
    ])
    v = {r["order_item_id"]: r for r in validate.order_items_validated(items, products(spark, [1, 1])).collect()}
    assert len(v) == 6
    assert v[1]["is_negative_quantity"] is True and v[1]["is_valid"] is False
    assert v[2]["is_valid"] is None and v[2]["is_negative_quantity"] is None
    assert v[3]["is_valid"] is False
    assert v[4]["is_orphaned_product"] is True and v[5]["is_orphaned_product"] is True
    assert v[6]["is_valid"] is True


def test_pricing_uses_line_price_and_keeps_odd_discounts(spark):
    ts = dt.datetime(2026, 1, 1)
    items = lines(spark, [(1, 1, 10, 2, 10.0, 0.25, ts, ts), (1, 2, 10, 2, 10.0, None, ts, ts),
                          (1, 3, 10, 2, 10.0, 1.5, ts, ts)])
    priced = validate.order_items_priced(validate.order_items_validated(items, products(spark, [1])))
    got = {r["order_item_id"]: (r["gross_amount"], r["net_amount"]) for r in priced.collect()}
    assert got == {1: (20.0, 15.0), 2: (20.0, None), 3: (20.0, -10.0)}


def payments(spark, rows):
    return spark.createDataFrame(rows, "payment_id bigint, order_id bigint, payment_date_raw string, settle_date_raw string, "
                                       "amount double, payment_method string, landed_at timestamp, payment_date timestamp, "
                                       "settle_date timestamp")


def test_settlement_sequence_compares_instants_and_lag_counts_days(spark):
    ts = dt.datetime(2026, 1, 1)
    p = payments(spark, [
        (1, 1, "", "", 1.0, "card", ts, dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 9)),
        (2, 2, "", "", 1.0, "card", ts, dt.datetime(2026, 1, 1, 23, 59), dt.datetime(2026, 1, 2, 0, 1)),
        (3, 3, "", "", 1.0, "card", ts, None, dt.datetime(2026, 1, 2)),
        (4, 4, "", "", 1.0, "card", ts, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
    ])
    got = {r["payment_id"]: (r["is_valid_settlement_sequence"], r["settlement_lag_days"])
           for r in validate.payments_validated(p).collect()}
    assert got == {1: (False, 0), 2: (True, 1), 3: (None, None), 4: (True, 0)}


def test_order_fact_grain_zero_fill_and_payments(spark):
    ts = dt.datetime(2026, 1, 1)
    enriched = spark.createDataFrame(
        [(1, 100, "A B", "gold", 1, "S", "north", ts, "cancelled", "online", "online"),
         (2, 101, "", None, None, None, None, None, "completed", "in_store", None)],
        "order_id bigint, customer_id bigint, customer_name string, current_loyalty_tier string, store_id bigint, "
        "store_name string, region string, order_date timestamp, status string, order_channel string, "
        "store_channel string")
    priced = validate.order_items_priced(validate.order_items_validated(lines(spark, [
        (1, 1, 1, 1, 5.0, 0.0, ts, ts),        # counted although the order is cancelled
        (1, 2, 2, -1, 5.0, 0.0, ts, ts),       # order 2 has only an invalid line
        (1, 3, 99, 1, 5.0, 0.0, ts, ts),       # line of an unknown order
    ]), products(spark, [1])))
    pays = validate.payments_validated(payments(spark, [
        (1, 1, "", "", 3.0, "card", ts, ts, ts), (2, 1, "", "", 2.0, "card", ts, ts, ts)]))
    returns = spark.createDataFrame([(1, 1, None, 1.0, None, ts, None, False), (2, 1, None, None, None, ts, None, False),
                                     (3, 1, None, 7.0, None, ts, None, True)],
                                    "return_id bigint, order_id bigint, return_date_raw string, refund_amount double, "
                                    "reason string, landed_at timestamp, return_date timestamp, is_orphaned boolean")
    fact = modeling.fct_orders(enriched, priced, pays, returns)
    assert fact.columns == list(modeling.FCT_ORDERS_COLUMNS)
    rows = sorted(fact.collect(), key=lambda r: (r["order_id"], r["payment_amount"] or 0))
    assert [r["order_id"] for r in rows] == [1, 1, 2]            # two payments give two rows
    assert rows[0]["valid_item_count"] == 1 and rows[0]["return_count"] == 2 and rows[0]["total_refund_amount"] == 1.0
    o2 = rows[2]
    assert (o2["valid_item_count"], o2["order_net_amount"], o2["order_gross_amount"]) == (0, 0.0, None)
    assert o2["payment_amount"] is None and o2["return_count"] == 0


def test_customer_name_of_unknown_and_nameless_customers(spark):
    ts = dt.datetime(2026, 1, 1)
    latest = spark.createDataFrame([(1, 10, 1, ts, "completed", "online", ts, 1), (2, 11, 1, ts, "completed", "online", ts, 1)],
                                   "order_id bigint, customer_id bigint, store_id bigint, order_date timestamp, "
                                   "status string, channel string, landed_at timestamp, versions bigint")
    customers = spark.createDataFrame([(10, None, None, None)],
                                      "customer_id bigint, first_name string, last_name string, loyalty_tier string")
    stores = spark.createDataFrame([(1, "S", None, "online")], "store_id bigint, store_name string, region string, channel string")
    got = {r["order_id"]: r["customer_name"] for r in modeling.orders_enriched(latest, customers, stores).collect()}
    assert got == {1: "", 2: None}


def test_latest_order_version_prefers_latest_landing_then_greatest_status(spark):
    rows = [(1, 5, 1, "2026-01-01", "pending", "online", dt.datetime(2026, 1, 1)),
            (1, 5, 1, "2026-01-01", "completed", "online", dt.datetime(2026, 1, 2)),
            (1, 5, 1, "2026-01-01", "completed", "online", dt.datetime(2026, 1, 2)),
            (2, 6, 1, "bad", "cancelled", "online", dt.datetime(2026, 1, 1)),
            (2, 6, 1, "bad", "pending", "online", dt.datetime(2026, 1, 1))]
    orders = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, store_id bigint, order_date string, "
                                         "status string, channel string, landed_at timestamp")
    got = {r["order_id"]: (r["status"], r["versions"], r["order_date"]) for r in modeling.latest_order_versions(orders).collect()}
    assert got == {1: ("completed", 2, dt.datetime(2026, 1, 1)), 2: ("pending", 2, None)}
