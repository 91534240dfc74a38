"""The seven raw retail extracts and their declared schemas.

Source dates are declared as strings so that the raw text survives ingest unchanged; they are
parsed later by :func:`millrace.functions.parse_mixed_timestamp`. Reading with a declared schema
skips schema inference (an extra pass over every file) and makes a drifted file fail loudly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared layout of each raw table, in file column order.
RAW_SCHEMAS: dict[str, str] = {
    "customer_extracts": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, signup_date STRING, "
        "loyalty_tier STRING, updated_at STRING, extract_id INT, extracted_at TIMESTAMP"
    ),
    "product_extracts": (
        "product_id BIGINT, product_name STRING, category STRING, unit_price DOUBLE, updated_at STRING, "
        "extract_id INT, extracted_at TIMESTAMP"
    ),
    "stores": "store_id BIGINT, store_name STRING, region STRING, channel STRING",
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, store_id BIGINT, order_date STRING, status STRING, "
        "channel STRING, landed_at TIMESTAMP"
    ),
    "order_lines": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, unit_price DOUBLE, "
        "discount DOUBLE, landed_at TIMESTAMP"
    ),
    "payments": (
        "payment_id BIGINT, order_id BIGINT, payment_date STRING, settle_date STRING, amount DOUBLE, "
        "payment_method STRING, landed_at TIMESTAMP"
    ),
    "order_returns": (
        "return_id BIGINT, order_id BIGINT, return_date STRING, refund_amount DOUBLE, reason STRING, "
        "landed_at TIMESTAMP"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The items of each return, delivered beside the seven tables and read only by the jobs on returned items.
RETURN_LINES = "return_line_id BIGINT, return_id BIGINT, order_item_id BIGINT, quantity INT, landed_at TIMESTAMP"


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(raw_schema(table)).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_return_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(RETURN_LINES).parquet(f"{source_dir.rstrip('/')}/return_lines.parquet")


def read_raw_as_is(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a raw table with the schema stored in the file, for schema checks."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The seven raw extracts as DataFrames."""

    customer_extracts: DataFrame
    product_extracts: DataFrame
    stores: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    payments: DataFrame
    order_returns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(**{t: read_raw(spark, source_dir, t) for t in RAW_TABLES})

    @classmethod
    def load_csv(cls, spark: SparkSession, csv_root: str) -> "RawTables":
        """The raw tables from headered CSV folders ``<csv_root>/<table>``, read with declared schemas."""
        from millrace.sources.delimited import read_csv

        return cls(**{t: read_csv(spark, f"{csv_root.rstrip('/')}/{t}", raw_schema(t)) for t in RAW_TABLES})

    def known_at(self, time: dt.datetime) -> "RawTables":
        """The rows that had arrived by ``time``; tables without an arrival time are whole."""
        def arrived(rows: DataFrame) -> DataFrame:
            column = next((c for c in ("landed_at", "extracted_at") if c in rows.columns), None)
            return rows if column is None else rows.where(F.col(column) <= F.lit(time))

        return RawTables(**{t: arrived(rows) for t, rows in self.items()})

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def items(self):
        return [(t, self.get(t)) for t in RAW_TABLES]
