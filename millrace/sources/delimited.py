"""Headered CSV export and import that lose nothing.

Quotes inside values are doubled (RFC 4180), blanks around values are kept, values may span lines,
timestamps keep microseconds and their zone, and NULL (an unquoted empty field) stays distinct
from the empty string (a quoted empty field). Reading uses a declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# A file whose values may span lines is read by one task, so no file grows beyond this many rows.
ROWS_PER_FILE = 1_000_000

# Stand-in for a quoted empty field while reading; it becomes the empty string again right away.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV files (no index column) in the folder ``path``."""
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).mode(mode).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first line of the CSV files in ``path``."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the declared ``schema``."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    restored = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*restored)
