"""Declared table tests on small stored tables."""

import pytest

from millrace.plans.layers import new_warehouse
from millrace.plans.table_tests import run_table_tests


def test_failing_rows_and_the_outcome_are_kept(spark):
    warehouse = new_warehouse(spark)
    warehouse.overwrite(spark.createDataFrame([(1, "a"), (1, "A"), (2, None), (None, "b"), (None, "b")], "id INT, kind STRING"), "gold", "t")
    warehouse.overwrite(spark.createDataFrame([(1,), (1,), (None,)], "id INT"), "gold", "parents")
    tests = [{"column": "gold.t.id", "not_null": True, "unique": True, "relationships": "gold.parents.id"},
             {"column": "gold.t.kind", "accepted_values": ["a", "b"]},
             {"column": "gold.parents.id", "accepted_values": [1]}]
    got = {(r.table_name, r.column_name, r.test): (r.failing_rows, r.passed) for r in run_table_tests(warehouse, tests).collect()}
    assert got == {("gold.t", "id", "not_null"): (2, False), ("gold.t", "id", "unique"): (2, False),
                   ("gold.t", "id", "relationships"): (1, False), ("gold.t", "kind", "accepted_values"): (1, False),
                   ("gold.parents", "id", "accepted_values"): (0, True)}
    run_table_tests(warehouse, tests[2:])
    assert [tuple(r)[1:] for r in warehouse.read("audit", "table_test_runs").orderBy("run_at").collect()] == [("failed", 5, 4), ("passed", 1, 0)]
    assert warehouse.read("audit", "table_tests").count() == 6


def test_unknown_kinds_are_refused(spark):
    with pytest.raises(ValueError, match="positive"):
        run_table_tests(new_warehouse(spark), [{"column": "gold.t.id", "positive": True}])
