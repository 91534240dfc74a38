"""Streaming sources: raw extracts read as they land, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.raw import raw_schema


def landed(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of raw ``table`` landing in ``folder``.

    ``pattern`` selects the table's files inside the folder (default: ``<table>*.parquet``), each of which
    may also be a folder of part files; files are taken in arrival order, ``max_files_per_trigger`` at a
    time when given.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The braces make any name a pattern: Spark takes a plain path for a folder, even where it is a file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern or f'{table}*.parquet'}}}")
