"""CSV export of the raw extracts, and a check that reading the export back loses nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.checks import union_all
from millrace.session import configure, scratch_folder
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.raw import RAW_TABLES, raw_schema, read_raw


def roundtrip_report(name: str, source: DataFrame, back: DataFrame) -> DataFrame:
    """Rows written, rows read, and read rows not matched one to one by an equal source row."""
    written = source.select(F.lit(1).alias("_w"), F.lit(0).alias("_r"), F.lit(0).alias("_d"))
    read = back.select(F.lit(0).alias("_w"), F.lit(1).alias("_r"), F.lit(0).alias("_d"))
    differing = back.exceptAll(source).select(F.lit(0).alias("_w"), F.lit(0).alias("_r"), F.lit(1).alias("_d"))
    totals = written.unionByName(read).unionByName(differing).agg(
        F.sum("_w").alias("rows_written"), F.sum("_r").alias("rows_read"), F.sum("_d").alias("rows_differing"))
    return totals.select(F.lit(name).alias("table_name"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("rows_written", "rows_read", "rows_differing")])


def csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every raw table as headered CSV (a folder per table) and compare the read-back rows."""
    root = scratch_folder(configure(spark), "csv-export")
    reports = []
    for table in RAW_TABLES:
        source = read_raw(spark, source_dir, table)
        write_csv(source, f"{root}/{table}")
        back = read_csv(spark, f"{root}/{table}", raw_schema(table))
        reports.append(roundtrip_report(table, source, back))
    return union_all(reports)
