"""Declared tests of stored tables.

A declaration is a JSON list with one entry per column, named ``layer.table.column``, and the tests it must pass:

* ``"not_null": true`` fails rows whose value is NULL,
* ``"unique": true`` fails rows whose value another row holds too,
* ``"accepted_values": [...]`` fails rows with any other value,
* ``"relationships": "layer.table.column"`` fails rows whose value that column lacks.

All but ``not_null`` let NULL pass. ``table_tests.json`` is the library's own suite; pass the entries of your own
list, alone or added to it, to :func:`run_table_tests`.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ingest import run_timestamp
from millrace.plans.layers import new_warehouse
from millrace.plans.runs import MedallionRun
from millrace.session import configure
from millrace.sources.warehouse import Warehouse, figures_of

KINDS = ("not_null", "unique", "accepted_values", "relationships")


def default_tests() -> list[dict]:
    return json.loads(Path(__file__).with_name("table_tests.json").read_text())


def _column(warehouse: Warehouse, name: str) -> DataFrame:
    """The values of ``layer.table.column`` as the one column ``value``."""
    layer, table, column = name.split(".", 2)
    return warehouse.read(layer, table).select(F.col(f"`{column}`").alias("value"))


def _failing(warehouse: Warehouse, name: str, kind: str, wanted) -> tuple[DataFrame, dict]:
    """A table and the aggregate over it that counts the rows of ``name`` failing one test."""
    values = _column(warehouse, name)
    if kind == "not_null":
        return values, {"failing": F.count_if(F.isnull("value"))}
    if kind == "accepted_values":
        return values, {"failing": F.count_if(~F.col("value").isin(wanted))}
    if kind == "unique":
        repeated = F.when((F.col("count") > 1) & F.col("value").isNotNull(), F.col("count"))
        return values.groupBy("value").count(), {"failing": F.sum(repeated)}
    # Equal values are counted first, so a value that many rows share is looked up once.
    counts = values.where("value is not null").groupBy("value").count()
    return counts.join(_column(warehouse, wanted).distinct(), "value", "left_anti"), {"failing": F.sum("count")}


def run_table_tests(warehouse: Warehouse, tests: list[dict] | None = None, run_at: dt.datetime | None = None) -> DataFrame:
    """Run ``tests`` (by default the library's suite) in one job; one row per test with its failing rows.

    The results are kept in ``audit.table_tests`` and the outcome of the whole run, ``passed`` or ``failed``, in
    ``audit.table_test_runs``. A failing test neither stops the others nor raises.
    """
    declared = [(entry["column"], kind, entry[kind]) for entry in (default_tests() if tests is None else tests)
                for kind in entry if kind != "column" and entry[kind] is not False]
    unknown = sorted({kind for _, kind, _ in declared} - set(KINDS))
    if unknown:
        raise ValueError(f"no such table test: {', '.join(unknown)}")
    counted = figures_of([(f"{name} {kind}", *_failing(warehouse, name, kind, wanted)) for name, kind, wanted in declared]) if declared else {}
    rows = []
    for name, kind, _ in declared:
        table, column = ".".join(name.split(".", 2)[:2]), name.split(".", 2)[2]
        failing = counted[f"{name} {kind}"]["failing"]
        rows.append((table, column, kind, failing, failing == 0))
    spark, time = warehouse.spark, F.lit(run_at or run_timestamp()).cast("timestamp").alias("run_at")
    results = spark.createDataFrame(rows, "table_name STRING, column_name STRING, test STRING, failing_rows BIGINT, passed BOOLEAN")
    failed = sum(not row[-1] for row in rows)
    outcome = spark.createDataFrame([("failed" if failed else "passed", len(rows), failed)], "status STRING, tests INT, failed_tests INT")
    warehouse.append(results.select(time, "*"), "audit", "table_tests")
    warehouse.append(outcome.select(time, "*"), "audit", "table_test_runs")
    return results


def schema_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole flow, then the declared tests on its stored silver and gold tables."""
    run = MedallionRun(configure(spark), source_dir, new_warehouse(spark))
    run.run_all()
    return run_table_tests(run.warehouse, run_at=run.run_ts)
