"""The feed of changed orders against the reference fact of every run."""

import datetime as dt
import math
from collections import Counter

import pytest

from conftest import data_dir
from frames import duck_connection, duck_rows, spark_rows
from millrace.plans.change_feed import QUARTERS, fct_orders_change_feed, refresh_fact
from millrace.plans.layers import new_warehouse
from millrace.plans.reference_sql import reference_sql
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RAW_TABLES, RawTables


def fact_known_at(source: str, time: dt.datetime | None) -> dict[int, list[tuple]]:
    """The reference fact rows of each order over the rows that had arrived by ``time``."""
    con = duck_connection(source)
    for table in RAW_TABLES:
        columns = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]
        arrived = next((c for c in ("landed_at", "extracted_at") if c in columns), None)
        if time and arrived:
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet') "
                        f"WHERE {arrived} <= TIMESTAMPTZ '{time.isoformat()}'")
    columns, rows = duck_rows(con, reference_sql("fct_orders"))
    found = {}
    for row in rows:
        found.setdefault(row[columns.index("order_id")], []).append(tuple(round(v, 5) if isinstance(v, float) else v for v in row))
    return found, columns.index("order_net_amount")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_holds_the_orders_whose_fact_rows_differ(spark, scale):
    source = data_dir(scale)
    want, before = {}, {}
    for run_no, time in enumerate((*QUARTERS, None), start=1):
        after, net = fact_known_at(source, time)
        for order, rows in after.items():
            if Counter(rows) != Counter(before.get(order, [])):
                want[run_no, order] = ("changed" if order in before else "added", rows[0][net])
        before = after
    got = {(run_no, order): (kind, net) for run_no, order, kind, net in spark_rows(fct_orders_change_feed(spark, source))}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], abs_tol=1e-4) for k in want)
    assert {kind for kind, _ in want.values()} == {"added", "changed"}


def test_a_repeated_run_adds_nothing(spark):
    m = RetailModel(RawTables.load(spark, data_dir("sf0.001")))
    table = new_warehouse(spark).history("gold", "fct_orders")
    refresh_fact(table, m, 1)
    first = table.read_segments("changes").count()
    refresh_fact(table, m, 1)
    refresh_fact(table, m, 2)
    assert table.read_segments("changes").count() == first > 0
