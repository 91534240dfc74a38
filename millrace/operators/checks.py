"""Data-quality checks returned as DataFrames (one aggregate job each, no driver-side loops).

Every check is a single aggregation over the table it inspects, so it runs as a partial
(map-side) aggregate followed by a tiny final merge, whatever the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import parse_mixed_timestamp


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_of(flag: Column) -> Column:
    """Rows where ``flag`` is true (false and NULL are not counted), as bigint."""
    return F.count_if(flag).cast("bigint")


def table_row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, repeated rows included."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
                      for name, df in tables])


def invalid_line_count(validated: DataFrame) -> DataFrame:
    return validated.agg(
        count_of(~F.col("is_valid")).alias("invalid_lines"),
        count_of(F.col("is_valid").isNull()).alias("unknown_lines"),
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
    )


def bad_settlement_count(payments: DataFrame) -> DataFrame:
    return payments.agg(
        count_of(~F.col("is_valid_settlement_sequence")).alias("early_settlements"),
        count_of(F.col("is_valid_settlement_sequence").isNull()).alias("unchecked_payments"),
        F.count(F.lit(1)).cast("bigint").alias("total_payments"),
    )


def orphan_return_count(returns: DataFrame) -> DataFrame:
    return returns.agg(
        count_of(F.col("is_orphaned")).alias("orphaned_returns"),
        F.count(F.lit(1)).cast("bigint").alias("total_returns"),
    )


def negative_total_count(fact: DataFrame) -> DataFrame:
    negative = F.col("order_net_amount") < 0
    return fact.agg(
        count_of(negative).alias("negative_net_rows"),
        F.count_distinct(F.when(negative, F.col("order_id"))).cast("bigint").alias("negative_net_orders"),
    )


def row_count_reconciliation(source: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing the row counts of two tables (one union, one aggregate)."""
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_f"))
              .unionByName(fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))))
    counts = tagged.agg(F.sum("_s").cast("bigint").alias("source_rows"), F.sum("_f").cast("bigint").alias("fact_rows"))
    return counts.select(
        F.coalesce("source_rows", F.lit(0).cast("bigint")).alias("source_rows"),
        F.coalesce("fact_rows", F.lit(0).cast("bigint")).alias("fact_rows"),
    ).withColumn("counts_match", F.col("source_rows") == F.col("fact_rows"))


def raw_duplicate_rows(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Exact repeated rows per table, and first-column keys held by several distinct rows.

    One scan per table: rows are grouped on all columns (NULLs equal) with their multiplicity,
    then the distinct rows are grouped by the first column; both aggregates combine map-side.
    """
    out = []
    for name, df in tables:
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
        per_key = per_row.groupBy(key).agg(F.count(F.lit(1)).alias("_d"), F.sum("_m").alias("_t"))
        figures = per_key.agg(F.sum("_t").alias("total"), F.sum("_d").alias("distinct"),
                              F.count_if(F.col("_d") > 1).alias("keys"))
        total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
        distinct = F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")
        out.append(figures.select(
            F.lit(name).alias("table_name"),
            total.alias("total_rows"),
            distinct.alias("distinct_rows"),
            (total - distinct).alias("repeated_rows"),
            F.col("keys").cast("bigint").alias("repeated_keys"),
        ))
    return union_all(out)


def null_rate_report(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, column_name, total_rows, null_count, null_rate)`` for every column; one scan per table."""
    out = []
    for name, df in tables:
        counts = df.agg(F.count(F.lit(1)).alias("_total"),
                        *[count_of(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                          for i, c in enumerate(df.columns)])
        out.append(counts.select(F.lit(name).alias("table_name"), F.col("_total").cast("bigint").alias("total_rows"),
                                 F.inline(pairs))
                   .select("table_name", "column_name", "total_rows", "null_count",
                           F.try_divide("null_count", "total_rows").cast("double").alias("null_rate")))
    return union_all(out)


# Raw date columns that must parse, per raw table.
RAW_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_extracts": ("signup_date", "updated_at"),
    "product_extracts": ("updated_at",),
    "shop_orders": ("order_date",),
    "payments": ("payment_date", "settle_date"),
    "order_returns": ("return_date",),
}


def unparseable_dates(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Every present raw date value that none of the accepted formats reads, once per row id."""
    out = []
    for name, df in tables:
        row_id = df.columns[0]
        for c in RAW_DATE_COLUMNS.get(name, ()):
            bad = df.where(F.col(c).isNotNull() & parse_mixed_timestamp(c).isNull())
            out.append(bad.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(row_id).alias("row_id"), F.col(c).alias("raw_value")))
    return union_all(out).distinct()


def schema_check(table: str, declared, actual) -> list[tuple]:
    """Rows ``(table, column, expected_type, actual_type, status)`` comparing two StructTypes."""
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for col_name, expected in want.items():
        got = have.get(col_name)
        status = "missing" if got is None else ("ok" if got == expected else "wrong_type")
        rows.append((table, col_name, expected, got, status))
    for col_name, got in have.items():
        if col_name not in want:
            rows.append((table, col_name, None, got, "extra"))
    return rows


SCHEMA_CHECK_COLUMNS = "table_name STRING, column_name STRING, expected_type STRING, actual_type STRING, status STRING"


def referential_integrity(relation: str, child: DataFrame, child_key: str, parent_keys: DataFrame) -> DataFrame:
    """NULL and dangling references of ``child.child_key`` against a parent key column."""
    keys = parent_keys.where(F.col("_pk").isNotNull()).distinct().withColumn("_present", F.lit(True))
    rows = child.distinct()
    joined = rows.join(keys, rows[child_key] == keys["_pk"], "left")
    dangling = F.col(child_key).isNotNull() & F.col("_present").isNull()
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("child_rows"),
        count_of(F.col(child_key).isNull()).alias("null_refs"),
        count_of(dangling).alias("orphan_refs"),
        F.count_distinct(F.when(dangling, F.col(child_key))).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "null_refs", "orphan_refs", "orphan_keys")
