"""Stored tables: what readers see during and after writes, merged segments, buckets and withdrawn extracts."""

import datetime as dt

import pytest

from millrace.operators import history as hist
from millrace.plans.history import HistoryJob
from millrace.sources.warehouse import BucketedTable, HistoryTable, VersionedTable, Warehouse, add_segment

SPEC = hist.HistorySpec(entity="people", key="id", tracked=("a",), carried=("updated_at", "extract_id"))


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n bigint")


def values_of(df):
    return sorted(r["n"] for r in df.collect())


def test_stopped_write_leaves_the_old_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite(numbers(spark, 1, 2), "bronze", "t")
    failing = spark.range(100, numPartitions=4).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("bigint").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(failing, "bronze", "t")
    assert values_of(wh.read("bronze", "t")) == values_of(Warehouse(spark, str(tmp_path)).read("bronze", "t")) == [1, 2]
    wh.overwrite(numbers(spark, 3), "bronze", "t")
    assert values_of(Warehouse(spark, str(tmp_path)).read("bronze", "t")) == [3]


def test_tables_written_together_show_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for table in ("a", "b"):
        wh.overwrite(numbers(spark, 1), "gold", table)
    early = Warehouse(spark, str(tmp_path))
    early.versions()
    with pytest.raises(RuntimeError), wh.together():
        wh.overwrite(numbers(spark, 2), "gold", "a")
        assert values_of(wh.read("gold", "a")) == [2]
        raise RuntimeError("stopped")
    assert values_of(wh.read("gold", "a")) == [1]
    with wh.together():
        wh.overwrite(numbers(spark, 3), "gold", "a")
        assert values_of(Warehouse(spark, str(tmp_path)).read("gold", "a")) == [1]
        wh.overwrite(numbers(spark, 4), "gold", "b")
    late = Warehouse(spark, str(tmp_path))
    assert [values_of(late.read("gold", t)) for t in ("a", "b")] == [[3], [4]]
    # A reader that began before the write finishes on what it first saw.
    assert [values_of(early.read("gold", t)) for t in ("a", "b")] == [[1], [1]]


def test_segments_stay_few():
    segments = []
    for version in range(1, 1001):
        taken, segments = add_segment(segments, version)
        assert len(segments) <= 10 and not set(taken) & {v for v, _ in segments}
    assert sum(loads for _, loads in segments) == 1000


def test_segments_keep_every_row(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    for version in range(1, 8):
        table.commit(version, version, 1, table.write_segment(numbers(spark, version), version, "seen"))
    assert values_of(VersionedTable(spark, str(tmp_path / "t")).read_segments("seen")) == [*range(1, 8)]


def test_bucketed_table_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "n", buckets=8)
    table.replace(numbers(spark, *range(100)), numbers(spark, *range(100)), 0)
    before = table.state()["buckets"]
    table.replace(numbers(spark, 7, 7), numbers(spark, 7), 1)
    after = table.state()["buckets"]
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert values_of(table.read()) == sorted([*range(100), 7])
    table.replace(numbers(spark), numbers(spark, *range(100)), 2)
    assert table.state()["buckets"] == {} and table.read() is None


def extracts(spark, rows):
    day = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(k, a, day + dt.timedelta(days=e), e) for k, a, e in rows],
                                 "id bigint, a string, updated_at timestamp, extract_id int")


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*SPEC.columns).collect()), key=repr)


def test_extract_taken_back_and_delivered_again(spark, tmp_path):
    rows = [(1, "a", 1), (2, "a", 1), (1, "b", 2), (3, "new", 2), (1, "a", 3), (2, "c", 3), (2, "d", 4)]
    table = HistoryTable(spark, str(tmp_path / "h"))
    job = HistoryJob(table, SPEC)
    job.run(extracts(spark, rows))
    versions = table.current_version()
    job.withdraw(extracts(spark, rows), 2)
    without = hist.history_from_snapshots(extracts(spark, [r for r in rows if r[2] != 2]), SPEC)
    assert rows_of(table.read()) == rows_of(without) and table.current_version() == versions + 1
    job.withdraw(extracts(spark, rows), 2)
    job.run(extracts(spark, rows))
    assert table.current_version() == versions + 1
    corrected = [r for r in rows if r[2] != 2] + [(1, "z", 2), (4, "x", 2)]
    job.apply_extract(extracts(spark, corrected), 2)
    assert rows_of(HistoryTable(spark, str(tmp_path / "h")).read()) == rows_of(hist.history_from_snapshots(extracts(spark, corrected), SPEC))
    # Old versions stay readable.
    assert rows_of(table.read(versions)) == rows_of(hist.history_from_snapshots(extracts(spark, rows), SPEC))
