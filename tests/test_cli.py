"""The command line lists every job and runs one into a folder."""

from conftest import data_dir
from millrace.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("fct_orders", "medallion_run", "customers_scd2", "stream_fct_orders_upsert", "csv_roundtrip"):
        assert expected in names


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "invalid_line_count", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
