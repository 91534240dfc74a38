"""Bronze ingest: parse mixed dates, keep the raw text, flag missing values, stamp the load time.

Everything happens in one projection over the scan, so ingest is a map-only stage: no shuffle,
no row dropped, and the whole step stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp

INGESTED_AT = "_ingested_at"


@dataclass(frozen=True)
class IngestSpec:
    """How one raw table becomes a bronze table."""

    bronze_name: str
    source: str
    date_cols: tuple[str, ...] = ()
    null_flag_cols: tuple[str, ...] = ()


# The seven bronze tables and the raw table each is landed from.
BRONZE_SPECS: tuple[IngestSpec, ...] = (
    IngestSpec("customers", "customer_extracts", ("signup_date", "updated_at"), ("email", "loyalty_tier")),
    IngestSpec("products", "product_extracts", ("updated_at",)),
    IngestSpec("stores", "stores"),
    IngestSpec("orders", "shop_orders", ("order_date",)),
    IngestSpec("order_items", "order_lines"),
    IngestSpec("payments", "payments", ("payment_date", "settle_date")),
    IngestSpec("returns", "order_returns", ("return_date",)),
)

SPEC_BY_NAME = {s.bronze_name: s for s in BRONZE_SPECS}


def run_timestamp() -> dt.datetime:
    """One load time for a whole run, taken once on the Spark driver."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_timestamp(run_ts: dt.datetime | None) -> Column:
    """The load-time column: the given run time, or the query's start time when None."""
    return (F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()).alias(INGESTED_AT)


def preserve_raw_columns(df: DataFrame, date_cols: tuple[str, ...]) -> list[Column]:
    """Every column, with each date column renamed in place to ``<col>_raw``."""
    return [F.col(c).alias(f"{c}_raw") if c in date_cols else F.col(c) for c in df.columns]


def parsed_date_columns(date_cols: tuple[str, ...]) -> list[Column]:
    return [parse_mixed_timestamp(c).alias(c) for c in date_cols]


def null_flags(cols: tuple[str, ...]) -> list[Column]:
    """``<col>_is_null`` for each column: true exactly when the value is NULL."""
    return [F.col(c).isNull().alias(f"{c}_is_null") for c in cols]


def add_null_flags(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.select("*", *null_flags(cols))


def bronze_table(raw: DataFrame, spec: IngestSpec, run_ts: dt.datetime | None) -> DataFrame:
    """Land one raw table: raw text kept, dates parsed, missing values flagged, load time stamped."""
    return raw.select(
        *preserve_raw_columns(raw, spec.date_cols),
        *parsed_date_columns(spec.date_cols),
        *null_flags(spec.null_flag_cols),
        ingest_timestamp(run_ts),
    )
