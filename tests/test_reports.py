"""Queries without a single exact answer, checked against brute force or their stated tolerance."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import duck_connection
from millrace.plans import analytics, defects, exports, layers, quality
from millrace.plans.reference_sql import with_shared_tables
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RawTables


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.01")


def sorted_groups(con, sql):
    groups = defaultdict(list)
    for key, value in con.execute(sql).fetchall():
        groups[key].append(value)
    return {k: sorted(v) for k, v in groups.items()}


def assert_rank_close(values, got, q):
    """``got`` is one of ``values`` (up to the rounding of a sum of doubles, which depends on the
    order of addition) and its rank is within 1% of the exact rank."""
    n = len(values)
    want_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-12, abs_tol=1e-9)]
    assert ranks, f"{got} is not among the group's values"
    assert min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1


def test_settlement_lag_percentiles_within_rank_tolerance(spark, small):
    con = duck_connection(small)
    lags = sorted_groups(con, with_shared_tables(
        "SELECT coalesce(lower(trim(payment_method)), 'unknown'), settlement_lag_days FROM payments_validated "
        "WHERE settlement_lag_days IS NOT NULL"))
    got = analytics.settlement_lag_percentiles(spark, small).collect()
    assert {r["method"] for r in got} == set(lags)
    for r in got:
        assert r["payments"] == len(lags[r["method"]])
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert_rank_close(lags[r["method"]], r[c], q)


def test_order_value_quantiles_within_rank_tolerance(spark, small):
    con = duck_connection(small)
    vals = sorted_groups(con, with_shared_tables(
        "SELECT coalesce(lower(trim(region)), 'unknown'), order_net_amount FROM order_totals"))
    for r in analytics.approx_order_value_quantiles_by_region(spark, small).collect():
        assert r["orders"] == len(vals[r["region"]])
        assert_rank_close(vals[r["region"]], r["p50"], 0.5)
        assert_rank_close(vals[r["region"]], r["p95"], 0.95)


def test_approx_distinct_customers_within_five_percent(spark, small):
    m = RetailModel(RawTables.load(spark, small))
    o = m.orders_latest.where(F.col("order_date").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in o.groupBy("store_id", F.trunc("order_date", "month"))
             .agg(F.count_distinct("customer_id")).collect()}
    got = analytics.approx_distinct_customers_by_store_month(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["approx_customers"] - exact[(r["store_id"], r["order_month"])]) <= 0.05 * exact[(r["store_id"], r["order_month"])]


def test_approx_top_products_finds_every_heavy_product(spark, small):
    lines = RawTables.load(spark, small).order_lines
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["approx_lines"] for r in analytics.approx_top_products(spark, small).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    for p, n in got.items():
        assert exact[p] >= 0.009 * total and abs(n - exact[p]) <= 0.001 * total


def test_line_sample_is_repeatable_and_sized(spark, small):
    a = analytics.line_sample_audit(spark, small)
    b = analytics.line_sample_audit(spark, small)
    assert sorted(r["order_item_id"] for r in a.collect()) == sorted(r["order_item_id"] for r in b.collect())
    m = RetailModel(RawTables.load(spark, small))
    per_cat = Counter(r["category"] for r in a.collect())
    cats = m.order_items_validated.join(analytics._product_categories(m), "product_id", "left").select(
        F.when(F.col("is_orphaned_product"), "unknown").otherwise(F.coalesce("category", F.lit("unknown"))).alias("c"))
    for c, n in cats.groupBy("c").count().collect():
        assert abs(per_cat.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def brute_force_rules(baskets, min_support, min_confidence):
    n = len(baskets)
    counts = Counter()
    items = sorted({i for b in baskets for i in b})
    frequent = {frozenset([i]) for i in items if sum(i in b for b in baskets) / n >= min_support}
    level = frequent
    while level:
        for s in level:
            counts[s] = sum(s <= b for b in baskets)
        nxt = {a | b for a in level for b in level if len(a | b) == len(a) + 1}
        level = {s for s in nxt if sum(s <= b for b in baskets) / n >= min_support}
        frequent |= level
    for s in frequent:
        counts[s] = sum(s <= b for b in baskets)
    rules = {}
    for s in frequent:
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = counts[s] / counts[x]
            if conf >= min_confidence:
                rules[(tuple(sorted(x)), y)] = (counts[s] / n, conf, conf / (counts[frozenset([y])] / n))
    return rules


def test_association_rules_match_brute_force(spark):
    source = data_dir("sf0.001")
    m = RetailModel(RawTables.load(spark, source))
    per_order = defaultdict(set)
    for r in m.fct_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").collect():
        per_order[r[0]].add(r[1])
    want = brute_force_rules([frozenset(b) for b in per_order.values()], 0.01, 0.1)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in analytics.basket_association_rules(spark, source, 0.01, 0.1).collect()}
    assert set(got) == set(want)
    for k in want:
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k], want[k]))


def test_identity_clusters_match_union_find(spark, small):
    raw = RawTables.load(spark, small).customer_extracts
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(list)
    for cid, email in raw.select("customer_id", "email").collect():
        find(cid)
        if email is not None:
            by_email[email.strip().lower()].append(cid)
    for ids in by_email.values():
        for a, b in itertools.pairwise(ids):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for cid in list(parent):
        members[find(cid)].append(cid)
    want = {c: (min(ms), len(ms)) for ms in members.values() for c in ms}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.customer_identity_clusters(spark, small).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_raw_schema_check_reports_every_declared_column_ok(spark, small):
    rows = quality.raw_schema_check(spark, small).collect()
    assert rows and all(r["status"] == "ok" for r in rows)


def test_schema_check_statuses():
    from pyspark.sql.types import StructType

    from millrace.operators.checks import schema_check

    declared = StructType.fromDDL("a BIGINT, b STRING, c DOUBLE")
    actual = StructType.fromDDL("a BIGINT, b INT, d STRING")
    got = {r[1]: (r[4], r[2], r[3]) for r in schema_check("t", declared, actual)}
    assert got == {"a": ("ok", "bigint", "bigint"), "b": ("wrong_type", "string", "int"),
                   "c": ("missing", "double", None), "d": ("extra", None, "string")}


def test_table_preview_is_first_ten_payments(spark, small):
    got = [r["payment_id"] for r in quality.table_preview(spark, small).collect()]
    ids = sorted(r[0] for r in RawTables.load(spark, small).payments.select("payment_id").collect())
    assert got == ids[:10]


def test_csv_roundtrip_loses_nothing_on_odd_rows(spark):
    rows = exports.csv_roundtrip(spark, data_dir("odd")).collect()
    assert len(rows) == 7
    assert all(r["rows_written"] == r["rows_read"] and r["rows_differing"] == 0 for r in rows)


def test_injection_laws(spark, small):
    m = RetailModel(RawTables.load(spark, small))
    orphaned = defects.inject_orphan_keys(spark, small, seed=3, rate=0.05)
    picked = orphaned.where(F.col("product_id") == -1).select("order_item_id")
    validated = RetailModel(m.raw).order_items_validated
    from millrace.operators import validate
    from millrace.operators.ingest import SPEC_BY_NAME, bronze_table

    flagged = validate.order_items_validated(bronze_table(orphaned, SPEC_BY_NAME["order_items"], None),
                                             m.current_products).join(picked, "order_item_id", "left_semi")
    assert picked.count() > 0 and flagged.where(~F.col("is_orphaned_product")).count() == 0
    assert orphaned.count() == validated.count()
    moved = defects.inject_sequence_violations(spark, small, seed=3, rate=0.1)
    assert moved.where(F.col("settle_date") < F.col("payment_date")).count() > 0
    texts = defects.inject_mixed_date_formats(spark, small)
    from millrace.functions.dates import parse_mixed_timestamp

    back = texts.where(F.col("order_date").isNotNull()).select(
        "order_date", parse_mixed_timestamp("order_date_text").alias("p"), F.pmod("order_id", F.lit(3)).alias("k"))
    bad = back.where(F.when(F.col("k") == 1, F.col("p") != F.col("order_date"))
                     .otherwise(F.col("p") != F.date_trunc("day", "order_date")))
    assert bad.count() == 0
    flips = defects.inject_sign_flips(spark, small, seed=5, rate=0.5)
    assert flips.count() == m.raw.order_lines.distinct().count()
    nulls = defects.inject_nulls(spark, small, seed=1, email_rate=1.0, tier_rate=0.0)
    assert nulls.where(F.col("email").isNotNull()).count() == 0
    assert nulls.where(F.col("loyalty_tier").isNotNull()).count() == m.raw.customer_extracts.where(
        F.col("loyalty_tier").isNotNull()).count()


def test_staged_run_writes_sixteen_tables_and_reruns_alike(spark, small):
    from millrace.plans.layers import new_warehouse
    from millrace.plans.runs import MedallionRun

    wh = new_warehouse(spark)
    first = {(r[0], r[1]): r[2] for r in MedallionRun(spark, small, wh).run_all().collect()}
    assert len(first) == 16
    m = RetailModel(RawTables.load(spark, small))
    assert first[("gold", "fct_orders")] == m.fct_orders.count()
    assert first[("silver", "orders_enriched")] == m.orders_enriched.count()
    assert first[("bronze", "order_items")] == m.raw.order_lines.count()
    again = {(r[0], r[1]): r[2] for r in MedallionRun(spark, small, wh).run_all().collect()}
    assert again == first
    assert wh.scd2_history("silver", "customers_scd2").current_version() == 4
    checks = {r["check_name"]: r["value"] for r in wh.read("audit", "dq_history").collect()}
    assert len(checks) == 11 and checks["customer_keys_without_one_open_row"] == 0


def test_order_upsert_is_split_independent_and_idempotent(spark, small):
    from millrace.plans.layers import new_warehouse
    from millrace.plans.upserts import merge_latest_orders

    orders = RawTables.load(spark, small).shop_orders
    whole = merge_latest_orders(new_warehouse(spark), orders)
    cut = F.lit("2025-07-01").cast("timestamp")
    early, late = orders.where(F.col("landed_at") < cut), orders.where(F.col("landed_at") >= cut)
    wh = new_warehouse(spark)
    split = merge_latest_orders(wh, orders, [late, early, late])
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in whole.collect())


def test_bronze_run_counts_agree(spark, small):
    rows = layers.bronze_ingest_run(spark, small).collect()
    assert len(rows) == 7 and all(r["source_rows"] == r["written_rows"] for r in rows)
